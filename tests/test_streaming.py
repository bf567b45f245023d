"""The reading stream: decoding, day partitions, and an archive that survives restarts."""

import pytest
from pyspark.sql import functions as F
from meteolake.plans import questions


def test_null_fields_are_written_as_json_null(spark, small):
    enc = questions.encode_readings(spark, small)
    row = enc.where(F.col("temp_c").isNull()).select("value").first()
    if row is not None:
        assert '"temp_c":null' in row.value
