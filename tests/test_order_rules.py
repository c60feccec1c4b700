"""Rules on messages and audits, on rows worked out by hand."""

import json

from orderlens.functions.orders import event_time, rejection_reasons
from orderlens.operators.audit import ingest_latency, ingest_throughput
from orderlens.operators.orders import decode_orders
from orderlens.operators.quantiles import exact_percentiles
from orderlens.operators.reports import for_dimension


def test_a_bare_date_takes_no_offset(spark):
    texts = ["2026-03-01", "2026-03-01Z", "2026-03-01+05:30", "2026-03-01T05:30:00+05:30"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select(event_time(rows.t).cast("long").alias("at")).collect()
    assert [r["at"] for r in found] == [1772323200, None, None, 1772323200]


def test_events_seen_before_they_were_sent_give_a_negative_rate(spark):
    sent = spark.sql("SELECT 'a' event_id, 'r' run_id, timestamp'2026-03-01 00:00:10' sent_at")
    seen = spark.sql("SELECT 'a' event_id, 'ledger' store, timestamp'2026-03-01 00:00:08' observed_at")
    [row] = ingest_throughput(sent, seen).collect()
    assert (row.publish_rate, row.completion_rate) == (None, -0.5)


def test_long_product_names_can_be_looked_up(spark):
    name = "x" * 400
    rollup = spark.createDataFrame([("product", name, 1)], "dimension string, dimension_value string, order_count int")
    assert for_dimension(rollup, "product", name).count() == 1


def test_only_a_single_object_is_an_order(spark):
    # Made-up messages for the test.
    one = '{"city": "Pune", "quantity": "two"}'
    texts = [one, f" {one}\n", f"{one} and more", f"{one}{one}", f"{one},{one}", f"[{one}]", "", "null", None, "{}",
             f"{one}] junk", f"{one}],[{{}}", f'{one},{{"_end":true}}', f'{one},{{"_end":true}}]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    assert [r.city for r in decode_orders(rows).orderBy("i").collect()] == ["Pune", "Pune"] + [None] * 12


def test_a_store_without_sent_events_has_a_row(spark):
    sent = spark.sql("SELECT 'A' event_id, 'r' run_id, timestamp'2026-03-01 00:00:10' sent_at")
    seen = spark.sql("SELECT * FROM VALUES ('a', 'ledger', timestamp'2026-03-01 00:00:12'), "
                     "('b', 'archive', timestamp'2026-03-01 00:00:12') AS t(event_id, store, observed_at)")
    assert sorted(map(tuple, ingest_latency(sent, seen).collect())) == [
        ("archive", 0, None, None, None), ("ledger", 1, 2.0, 2.0, 2.0)]


def test_percentiles_by_nearest_rank(spark):
    values = [-5, -5, 0, 3, 3, 3, 12, 25, 25, 100]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 7)], "g string, v long")
    found = exact_percentiles(rows, "g", "v", (10, 50, 70, 95), width=10).collect()
    assert sorted(map(tuple, found)) == [("a", 10, -5), ("a", 50, 3), ("a", 70, 12), ("a", 95, 100),
                                         ("b", 10, 7), ("b", 50, 7), ("b", 70, 7), ("b", 95, 7)]


def test_amounts_are_plain_numbers(spark):
    texts = ['"1,0"', '"1.005"', "2.5", '"1e2"', '" 7"', '"0x10"', "NaN", '"-3."', "12345678901", "true"]
    rows = spark.createDataFrame([(i, f'{{"unit_price": {t}}}') for i, t in enumerate(texts)], "i int, value string")
    found = [r.unit_price and float(r.unit_price) for r in decode_orders(rows).orderBy("i").collect()]
    assert found == [None, 1.01, 2.5, 100, None, None, None, -3, None, None]


def test_every_rule_has_a_reason(spark):
    # Made-up orders for the test.
    good = {"event_id": "0f8fad5b-d9cb-469f-a165-70867728950e", "timestamp": "2026-03-01", "product": "", "category": "c",
            "status": "failed", "quantity": 2, "unit_price": 1.5, "total_amount": 3}
    wrong = [{}, {"event_id": "x"}, {"timestamp": "noon"}, {"product": None}, {"category": None}, {"status": "Failed"}, {"quantity": 0},
             {"unit_price": -1.5}, {"total_amount": 4}, {"quantity": None}, {"total_amount": None}, {"status": None, "unit_price": None}]
    texts = [json.dumps(good | change) for change in wrong] + ["{}", "junk", '{"city": "Pune"}']
    decoded = decode_orders(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string"))
    found = [(r.is_valid, r.reasons) for r in decoded.withColumn("reasons", rejection_reasons()).orderBy("i").collect()]
    assert found == [(not reasons, reasons) for reasons in (
        [], ["event_id"], ["timestamp"], ["product"], ["category"], ["status"], ["quantity", "total_amount"],
        ["unit_price", "total_amount"], ["total_amount"], ["quantity"], ["total_amount"], ["status", "unit_price"],
        ["unreadable"], ["unreadable"], list(good))]
