"""JSON bodies, made up for the tests, whose text looks like something that they are not."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinstream.operators.cleaning import typed_records
from coinstream.sources.snapshot_export import classify_body, extract_records

_PUSH = "device_id bigint, push_id string, received_at timestamp, body string"


def _pushes(spark, bodies):
    return spark.createDataFrame([(1, f"p{i}", None, body) for i, body in enumerate(bodies)], _PUSH)


def test_text_after_a_value_is_invalid(spark):
    bodies = ['{"conteo_global": 1}]', "5] x", "[1,2]]", '1, "b":2', "{}", "[1,2]"]
    kinds = _pushes(spark, bodies).select("body", classify_body(F.col("body")).alias("kind")).collect()
    assert [r.kind for r in kinds] == ["invalid"] * 4 + ["object", "array"]


def test_a_string_that_holds_an_object_is_no_record(spark):
    records = extract_records(_pushes(spark, ['["{\\"conteo_global\\": 9}", {"conteo_global": 2}]'])).collect()
    assert [(r.position, r.fields) for r in records] == [(1, {"conteo_global": "2"})]


def test_cart_fields_keep_their_json_type(spark):
    bodies = ['{"movimiento_carro": "true", "posicion_carro": "2"}', '{"Movimiento_carro": true, "Posicion_Carro": 3}']
    rows = typed_records(extract_records(_pushes(spark, bodies))).orderBy("push_id").collect()
    assert [(r.cart_moving, r.cart_position) for r in rows] == [(None, None), (True, 3)]
