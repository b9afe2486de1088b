"""Publishing: what is sent to the database and when it is committed, seen by a connection that records both."""

import pytest

from feedtables.operators.latest import newest_by_transaction
from feedtables.operators.sinks import Load, apply_staged, load_statements
from feedtables.plans import publish, sales


class Recorder:
    """A connection that notes statements, commits and rollbacks, and refuses statements with ``refused`` in them."""

    def __init__(self, refused=None):
        self.refused, self.log = refused, []

    def cursor(self):
        return self

    def execute(self, statement):
        self.log.append(statement)
        if self.refused and self.refused in statement:
            raise ValueError("refused by the database")

    def commit(self):
        self.log.append("COMMIT")

    def rollback(self):
        self.log.append("ROLLBACK")

    def close(self):
        self.log.append("CLOSE")


@pytest.fixture(scope="module")
def staged(spark):
    prices = spark.createDataFrame([], "id string, product string, price double")
    return [(Load("prices", prices, ["id", "product"]), "s1"), (Load("accounts", prices, ["id"], "keep_non_null"), "s2"),
            (Load("days", prices.select("id"), mode="full_refresh"), "s3")]


def test_statements(staged):
    update, insert = load_statements(*staged[0])
    match = '"prices"."id" = "s1"."id" AND "prices"."product" IS NOT DISTINCT FROM "s1"."product"'
    assert update == f'UPDATE "prices" SET "price" = "s1"."price" FROM "s1" WHERE {match}'
    assert insert == ('INSERT INTO "prices" ("id", "product", "price") SELECT "s1"."id", "s1"."product", "s1"."price" FROM "s1" '
                      f'WHERE NOT EXISTS (SELECT 1 FROM "prices" WHERE {match})')
    assert '"price" = COALESCE("s2"."price", "accounts"."price")' in load_statements(*staged[1])[0]
    assert load_statements(*staged[2]) == ['DELETE FROM "days"', 'INSERT INTO "days" ("id") SELECT "id" FROM "s3"']


def test_all_loads_are_committed_together(staged):
    database = Recorder()
    apply_staged(staged, lambda: database)
    applied = [s for load in staged for s in load_statements(*load)]
    assert database.log == [*applied, "COMMIT", *[f'DROP TABLE IF EXISTS "s{n}"' for n in (1, 2, 3)], "COMMIT", "CLOSE"]


def test_a_refused_statement_undoes_all_loads(staged):
    database = Recorder(refused='INSERT INTO "days"')
    with pytest.raises(ValueError, match="refused"):
        apply_staged(staged, lambda: database)
    end = database.log.index("ROLLBACK")
    assert "COMMIT" not in database.log[:end] and all(s.startswith("DROP") for s in database.log[end + 1:-2])
    assert database.log[-2:] == ["COMMIT", "CLOSE"]


def test_a_run_publishes_every_table(spark, odd):
    loads = {load.table: load for load in publish.publish_loads(spark, odd)}
    assert set(loads) == {"sales_history", "sales_summary", "sales_commissions", "sales_participants", "sales_price_details", "sales_report",
                          "ad_performance", "social_content", "social_account", "social_demographics", "calendar"}
    for load in loads.values():
        assert set(load.keys) <= set(load.rows.columns) and (load.mode == "full_refresh") == (not load.keys)
    plan = {r.table_name: r.rows for r in publish.warehouse_publish_job(spark, odd).collect()}
    assert plan.keys() == loads.keys()
    for name in ("sales_history", "sales_commissions", "social_demographics", "calendar"):
        rows, keys = loads[name].rows, loads[name].keys
        assert plan[name] == rows.count() > 0
        assert not keys or rows.filter(f"{keys[0]} IS NULL").isEmpty()


def test_the_newest_extracts_of_all_sales_tables_are_chosen_together(spark):
    lists = "transaction string, fetched_at int, request_status string, items array<int>"
    purchases = spark.createDataFrame([(1, "A", ("t", 1)), (2, "B", ("t", None)), (2, "B", ("t", 3)), (9, "C", (None, 4))],
                                      "fetched_at int, request_status string, purchase struct<transaction:string, n:int>")
    tables = [purchases, *[spark.createDataFrame(rows, lists) for rows in (
        [("t", 1, "B", [1]), ("t", 1, "A", [2]), ("u", 1, "A", None)], [(None, 1, "A", [1])], [("u", 2, "A", []), ("u", 1, "Z", [7])])]]
    newest = sales.newest_extracts(*tables)
    assert newest.count() == 2
    for name, table in zip(sales.EXTRACTS, [sales.with_transaction(purchases), *tables[1:]], strict=True):
        alone, found = newest_by_transaction(table), sales.extracts_of(newest, name)
        assert found.columns == alone.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, alone.collect()))
