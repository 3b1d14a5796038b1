from pyspark.sql import functions as F

from deskwatch.schemas import DATE, LONG, TEXT, build_schema
from deskwatch.streaming.tables import UpsertTable
from tests.support.compare import values
from tests.support.rows import DAY, make_df

PRICE_SCHEMA = build_schema(day=DATE, name=TEXT, price=LONG)


def make_prices_df(**prices: int):
    return make_df(
        ({"day": DAY, "name": name, "price": prices[name]} for name in prices),
        PRICE_SCHEMA,
    )


def test_upsert_delete_replay_and_compaction(folder):
    table = UpsertTable(folder, PRICE_SCHEMA, "day", ["day", "name"])
    table.upsert(make_prices_df(a=1, b=1, c=1), 0)
    table.upsert(make_prices_df(a=2, b=0), 1, remove_if=F.col("price") == 0)
    table.upsert(make_prices_df(a=99), 1)
    assert values(table.rows(), "name", "price") == [("a", 2), ("c", 1)]
    assert values(table.lookup(make_prices_df(a=0, b=0), 1), "name", "price") == [
        ("a", 1),
        ("b", 1),
    ]

    table.compact(range(2))
    assert values(table.stored.read(), "name", "price") == [("a", 2), ("c", 1)]
    assert len(table.stored.read().inputFiles()) == 1

    # A batch replayed after a restart first reruns the same compaction and must not read its own writes.
    table.upsert(make_prices_df(a=3), 2)
    table.compact(range(2))
    assert values(table.lookup(make_prices_df(a=0), 2), "price") == [(2,)]
