"""Decoding odd payloads built here (made up for the test, not real traffic)."""

from pyspark.sql import functions as F

from gemlytics.functions.events import EVENT_FIELD_NAMES
from gemlytics.operators.decode import decode_records
from gemlytics.plans.views import quarantine_reasons

RECORDS = [
    (0, 1, b'{"_id":"a","time_stamp":1777909084,"store_id":12,"is_paypal":false,"price":149.5}'),
    (0, 2, b'{bad'),
    (0, 3, None),
    (0, 4, b""),
    (0, 5, b'{"_id":"b","time_stamp":"1777909084"}'),
    (0, 6, b'{"_id":"c","time_stamp":99999999999999999999}'),
    (0, 7, b'{"_id":"d","time_stamp":1.5}'),
    (0, 8, b'{"_id":"e","option":{"option_label":"x"}}'),
    (0, 9, b'{"_id":"f","option":[{"option_label":"size","option_id":7,"value_label":"52","value_id":"9"}]}'),
    (0, 10, b'{"_id":"g\xff\xfe","user_agent":"ok"}'),
    (0, 11, b'[{"_id":"h"}]'),
    (0, 12, b'{"ID":"i","Product_Id":"p","unknown":1}'),
    (0, 13, b'{"_id":null,"product_id":" 123 ","store_id":"","current_url":"https://x.example.de/"}'),
    (0, 14, b'{}'),
    (0, 15, b'{"_id":"j","time_stamp":null}'),
    (0, 16, b'{"_id":"k","time_stamp":-62135596801}'),
    (0, 17, b'{"_id":"m","time_stamp":true}'),
    (0, 18, b'{"_id":"n"} xyz'),
    (0, 19, b'{"_id":"o"}{"_id":"p"}'),
    (0, 20, b'{"_id":"q"},{"_id":"r"}'),
    (0, 21, b"{'_id':'s'}"),
    (0, 22, b'{"_id":"t","price":NaN}'),
    (0, 23, b'{"_id":"u 1.50, 2.50","price": 1.50,"store_id":-1e2,"cat_id":12345678901234567890.125,"option":[{"value_id":0.10}]}'),
    (0, 24, b'{"_id":"v"}] trailing'),
    (0, 25, b'{"_id":"w"},{"end_mark":"1"}]'),
    (0, 26, b' '),
    (0, 27, b'{"_id":-0,"time_stamp": -0,"price":-0.0,"store_id":"-0, -0","cat_id":-05}'),
    (0, 28, b'{"_id":-0,"time_stamp": -0,"price":-0.0,"store_id":"-0, -0","cat_id":-5,"end_mark":"x"}'),
    (0, 29, b'{"_id":"x"} ] '),
]


def _records(spark):
    return spark.createDataFrame(RECORDS, "partition int, offset bigint, value binary")


def test_decode_edge_cases(spark):
    rows = {r["offset"]: r for r in decode_records(_records(spark)).collect()}
    assert rows[1]["store_id"] == "12" and rows[1]["is_paypal"] == "false" and rows[1]["price"] == "149.5"
    assert rows[1]["time_stamp"] == 1777909084
    for off in (2, 3, 4, 11, 14, 18, 19, 20, 21, 22, 24, 25, 26, 27, 29):
        assert all(rows[off][f] is None for f in EVENT_FIELD_NAMES), off
    assert rows[5]["_id"] == "b" and rows[5]["time_stamp"] is None
    assert rows[6]["_id"] == "c" and rows[6]["time_stamp"] is None
    assert rows[7]["time_stamp"] is None
    assert rows[8]["_id"] == "e" and rows[8]["option"] is None
    opt = rows[9]["option"][0]
    assert (opt["option_label"], opt["option_id"], opt["value_label"], opt["value_id"]) == ("size", "7", "52", "9")
    assert rows[10]["_id"] == "g��" and rows[10]["user_agent"] == "ok"
    assert rows[12]["_id"] is None and rows[12]["product_id"] is None
    assert rows[13]["product_id"] == " 123 " and rows[13]["store_id"] == ""
    assert rows[16]["time_stamp"] == -62135596801
    assert rows[17]["time_stamp"] is None
    assert [rows[23][f] for f in ("_id", "price", "store_id", "cat_id")] == ["u 1.50, 2.50", "1.50", "-1e2", "12345678901234567890.125"]
    assert rows[23]["option"][0]["value_id"] == "0.10"
    assert [rows[28][f] for f in ("_id", "time_stamp", "price", "store_id", "cat_id")] == ["-0", 0, "-0.0", "-0, -0", "-5"]
    assert len(rows) == len(RECORDS)


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in quarantine_reasons(_records(spark)).collect()}
    assert got[2] == "not_json" and got[11] == "not_json" and got[14] == "not_json" and got[12] == "not_json"
    assert all(got[off] == "not_json" for off in (18, 19, 20, 21, 22, 24, 25, 27, 29))
    assert got[3] == "no_payload" and got[4] == "no_payload"
    assert got[10] == "not_utf8"
    for off in (5, 6, 7, 8, 9, 13, 15, 16, 17):
        assert got[off] == "no_time", off
    assert 1 not in got
    raw = quarantine_reasons(_records(spark)).where(F.col("offset") == 10).first()["value"]
    assert bytes(raw) == RECORDS[9][2]
