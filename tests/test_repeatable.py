"""Jobs that store results can run again into one folder, and on input without good rows."""

from __future__ import annotations

from heliomet.operators.conform import canonical_positions
from heliomet.operators.naming import prepared_registry
from heliomet.sources.tables import read_table
from tests.conftest import folder


def test_registry_keys_and_spellings(spark):
    rows = [("abc", "MD_RAW_HEADER", ["TIMESTAMP", "\ttp_sfc "]), ("abc", "MD_RAW_HEADER", ["TIMESTAMP", "\ttp_sfc "])]
    registry = spark.createDataFrame(rows, "station string, header_key string, columns array<string>")
    aliases = read_table(spark, folder("sf0.001"), "column_aliases")
    positions = canonical_positions(registry, aliases, "MD").collect()
    assert len(positions) == 1 and positions[0].canon_pos["tp_sfc"] == 2
    assert prepared_registry(registry).count() == 1
