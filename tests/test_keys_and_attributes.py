"""Packed keys, prefix hashes and derived thread attributes."""


from threadsieve.functions.crc import prefix_crc, prefix_crc_value
from threadsieve.functions.keys import pack_key, unpack_id, unpack_type
from threadsieve.operators.documents import views_at_least_replies


def test_pack_and_unpack(spark):
    df = spark.createDataFrame([(10,), (0,), (2**40,)], "i bigint")
    out = df.select("i", pack_key("i", 1).alias("k")).select("i", "k", unpack_id("k").alias("u"),
                                                             unpack_type("k").alias("t")).collect()
    assert [r.k for r in out] == [641, 1, 2**46 + 1]
    assert all(r.u == r.i and r.t == 1 for r in out)


def test_prefix_crc_values(spark):
    df = spark.createDataFrame([("",), ("sale",), ("wanted",), ("faq",), ("Sale",), (None,)], "p string")
    got = [r.c for r in df.select(prefix_crc("p").alias("c")).collect()]
    assert got[:4] == [0, 3846946821, 3655579704, 3909055948]
    assert got[4] != got[1] and got[5] is None
    assert prefix_crc_value("sale") == 3846946821


def test_views_raised_above_replies(spark):
    df = spark.createDataFrame([(3, 7), (7, 7), (9, 7)], "views bigint, replycount bigint")
    got = [r.v for r in df.select(views_at_least_replies("views", "replycount").alias("v")).collect()]
    assert got == [8, 8, 9]
