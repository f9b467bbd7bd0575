"""The Spark jobs against plain SQL statements of the same results, run by DuckDB.

Each statement sits beside its job in the library. DuckDB reads the same Parquet tables, so the
two engines must agree row for row on the small tables and on the odd-rows copy.
"""

from __future__ import annotations

import os

import pytest

from conftest import as_set, data_dir, spark_set
from coinstream.plans import assistant, carts, firmware, machine_health

duckdb = pytest.importorskip("duckdb")

DATASETS = ["sf0.001", "odd"]

CASES = {
    "read_samples": (firmware.read_samples, firmware.CLEAN_SAMPLES_SQL),
    "detect_edges": (firmware.detect_edges, firmware.BEAM_EDGES_SQL),
    "running_counts": (firmware.running_counts, firmware.RUNNING_COUNTS_SQL),
    "hourly_coin_arrivals": (firmware.hourly_coin_arrivals, firmware.HOURLY_COIN_ARRIVALS_SQL),
    "boot_sessions": (firmware.boot_sessions, firmware.BOOT_SESSIONS_SQL),
    "stamp_ticks": (firmware.stamp_ticks, firmware.STAMP_TICKS_SQL),
    "sample_quality_report": (firmware.sample_quality_report, firmware.SAMPLE_QUALITY_SQL),
    "block_average": (firmware.block_average, firmware.BLOCK_AVERAGE_SQL),
    "tare_offset": (firmware.tare_offset, firmware.TARE_OFFSET_SQL),
    "calibrate_weight": (firmware.calibrate_weight, firmware.CALIBRATED_GRAMS_SQL),
    "hold_weight": (firmware.hold_weight, firmware.HELD_WEIGHT_SQL),
    "load_cell_quality_report": (firmware.load_cell_quality_report, firmware.LOAD_CELL_QUALITY_SQL),
    "classify_commands": (carts.classify_commands, carts.CLASSIFIED_COMMANDS_SQL),
    "command_replies": (carts.command_replies, carts.COMMAND_REPLIES_SQL),
    "command_sessions": (carts.command_sessions, carts.COMMAND_SESSIONS_SQL),
    "cart_command_audit": (carts.cart_command_audit, carts.COMMAND_AUDIT_SQL),
    "overspeed": (carts.overspeed, carts.OVERSPEED_POSES_SQL),
    "command_latency": (carts.command_latency, carts.COMMAND_LATENCY_SQL),
    "beam_blockages": (machine_health.beam_blockages, machine_health.BEAM_BLOCKAGES_SQL),
    "clock_drift": (machine_health.clock_drift, machine_health.CLOCK_DRIFT_SQL),
    "with_track": (carts.with_track, carts.RUNS_WITH_TRACK_SQL),
    "normalize_messages": (assistant.normalize_messages, assistant.SPOKEN_MESSAGES_SQL),
}


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(root)):
        if file.endswith(".parquet"):
            path = os.path.join(root, file)
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    job, sql = CASES[name]
    columns, expected = duckdb_rows(root, sql)
    result = job(spark, root)
    assert result.columns == columns
    assert spark_set(result, columns) == as_set(expected, columns)
