from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordweave.functions.binary import decode_length_prefixed_pair, length_prefixed
from recordweave.functions.text import body_lines, parse_active, parse_amount, parse_id, record_line, utf8_text

SUFFIX_CASES = [
    ("0000", 1),
    ("order-1234", 2),
    ("x1234", 2),
    ("abcd", 1),
    ("数据分析", 0),
    ("ab😀", 2),
    ("😀abc", 2),
    ("abc", None),
    ("", None),
    (None, None),
]


# Random text including characters outside the basic plane (two UTF-16 units each).
texts = st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=40)


def test_length_prefixed_layout(spark):
    df = spark.createDataFrame([("a1", "hi"), ("7", "é"), (None, None), ("", "")], "a string, b string")
    got = [r.h for r in df.select(F.hex(length_prefixed("a", "b")).alias("h")).collect()]
    assert got == [
        "00000002" "6131" "00000002" "6869",
        "00000001" "37" "00000002" "C3A9",
        "00000000" "00000000",
        "00000000" "00000000",
    ]


def _bytes(h: str) -> bytearray:
    return bytearray(bytes.fromhex(h))


def test_decode_flags_malformed_values(spark):
    # Made-up binary values, some deliberately corrupted, one per decoder outcome.
    cases = [
        (_bytes("00000002" "6131" "00000002" "6869"), None, "a1", "hi"),
        (None, "null_value", None, None),
        (_bytes("000000"), "too_short", None, None),
        (_bytes("FFFFFFFF00000000"), "bad_length", None, None),
        (_bytes("0000000A00000000"), "bad_length", None, None),
        (_bytes("0000000000000005616263"), "bad_length", None, None),
        (_bytes("000000000000000161" + "62"), "trailing_bytes", None, None),
        (_bytes("00000001FF00000000"), "invalid_utf8", None, None),
        (_bytes("0000000000000000"), None, "", ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v binary")
    rows = df.select(decode_length_prefixed_pair("v").alias("d")).collect()
    assert [(r.d.error, r.d.first, r.d.second) for r in rows] == [(c[1], c[2], c[3]) for c in cases]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=20)), st.one_of(st.none(), st.text(max_size=50))), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(decode_length_prefixed_pair(length_prefixed("a", "b")).alias("d")).collect()
    assert [(r.d.first, r.d.second, r.d.error) for r in rows] == [(a or "", b or "", None) for a, b in pairs]


def test_body_lines(spark):
    bodies = ["a\nb\n", "a\r\nb", "", "\n", "a\n\nb\r\r\n", "x"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.l for r in df.select(body_lines("body").alias("l")).collect()]
    assert got == [["a", "b"], ["a", "b"], [], [""], ["a", "", "b\r"], ["x"]]


def test_field_parsers(spark):
    df = spark.createDataFrame(
        [("123", "12.50", "TRUE"), ("12a", "n/a", "t"), (None, "", "False"), ("99999999999999999999", "-3", "yes")],
        "i string, a string, b string",
    )
    rows = df.select(parse_id("i").alias("i"), parse_amount("a").alias("a"), parse_active("b").alias("b")).collect()
    assert [tuple(r) for r in rows] == [(123, 12.5, True), (None, None, None), (None, None, False), (None, -3.0, None)]


def test_record_line_and_utf8_repair(spark):
    df = spark.createDataFrame([(1, None, 7, bytearray(b"v"))], "p int, k binary, o long, v binary")
    line = df.select(record_line("p", utf8_text("k"), "o", utf8_text("v")).alias("l")).first().l
    assert line == "partition:1\t key:null\t offset7\t valuev"
    bad = spark.createDataFrame([(bytearray(b"ab\xffc"),)], "v binary").select(utf8_text("v").alias("t")).first().t
    assert bad == b"ab\xffc".decode("utf-8", "replace")
