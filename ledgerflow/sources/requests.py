"""JSON request bodies (prediction overwrites and reviews) parsed natively.

``json_object_keys`` tells whether a body is a complete JSON object and which
fields it names, so an absent field (not named) differs from a present JSON
null.  ``from_json`` with string fields keeps numbers as their text, which
lets ``Confidence`` arrive as a number or a numeric string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.scalars import DECIMAL_TEXT
from ledgerflow.sources.schemas import LINE_KEY, REQUEST_KEY_FIELDS

# JSON field -> output column, key fields first (same order as LINE_KEY).
BODY_FIELDS = dict(zip(REQUEST_KEY_FIELDS, LINE_KEY)) | {
    "Prediction": "prediction", "ModelPrediction": "model_prediction", "Reviewer": "reviewer",
    "Comment": "comment", "Confidence": "confidence",
}
BODY_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in BODY_FIELDS])


def body_keys(body: str | Column = "body") -> Column:
    """Top-level field names of a complete JSON object, else null."""
    return F.json_object_keys(F.col(body) if isinstance(body, str) else body)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``parsed``, one column per body field, ``confidence`` (double) and ``missing_keys``."""
    keys = body_keys("body")
    # As the only element of an array, a body with anything after its object doesn't parse.
    several = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(BODY_SCHEMA),
                          {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    obj = F.when(F.size(several) == 1, several[0])
    parsed = keys.isNotNull() & obj.isNotNull()
    out = requests.withColumn("_keys", keys).withColumn("_obj", obj).withColumn("parsed", parsed)
    for field, col in BODY_FIELDS.items():
        value = F.col("_obj").getField(field)
        if col == "confidence":
            value = F.when(F.trim(value).rlike(DECIMAL_TEXT), value.try_cast("double"))
        out = out.withColumn(col, F.when(F.col("parsed"), value))
    absent = F.filter(F.array(*[F.lit(k) for k in REQUEST_KEY_FIELDS]),
                      lambda k: ~F.array_contains(F.col("_keys"), k))
    out = out.withColumn("absent_keys", F.when(F.col("parsed"), absent))
    out = out.withColumn("missing_keys", F.when(F.col("parsed"), F.size("absent_keys")).otherwise(F.lit(len(LINE_KEY)))
                         .cast("int"))
    present_null = F.filter(F.array(*[F.when(F.array_contains(F.col("_keys"), k) & F.col(c).isNull(), F.lit(k))
                                      for k, c in zip(REQUEST_KEY_FIELDS, LINE_KEY)]), lambda x: x.isNotNull())
    out = out.withColumn("null_keys", F.when(F.col("parsed"), present_null))
    return out.drop("_keys", "_obj")
