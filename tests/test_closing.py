"""Tests for the monthly close, using a landing area small enough to verify manually."""

import pytest
from tallybook.operators import ledger
from tallybook.schemas import LEDGER
from tests.frames import NOW, create_df, collect_sorted_tuples

LANDED_ROW_COUNTS = {"claims": 10, "agents": 5, "payments": 7, "blank": 0, "broken": 1}
MANIFEST = f"""Database,Tabla,Unloaded
erp,claims,10
crm,claims,12
erp,agents,8
erp,payments,4
erp,payments,-9223372036854775808
erp,blank,0
erp,ghost,7
erp,ghost_empty,0
erp,broken,1
{"d" * 101},claims,10
erp,claims
"""


def ledger_rows(spark, *rows):
    return create_df(
        spark, LEDGER, [(period, "erp", *row, "OK", NOW) for period, *row in rows]
    )


@pytest.fixture
def manifest(tmp_path):
    path = tmp_path / "control_202401.csv"
    path.write_text(MANIFEST)
    return str(path)


def test_totals_are_exact_and_raise_only_if_result_overflows(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    max_value_rows = [
        ("202401", "a", ledger.BIGINT_MAX, 0),
        ("202401", "b", ledger.BIGINT_MAX, 0),
    ]
    in_range_df = ledger_rows(
        spark, *max_value_rows, ("202401", "c", -ledger.BIGINT_MAX, 0)
    )
    assert collect_sorted_tuples(
        ledger.compute_period_totals(in_range_df), "total_unloaded"
    ) == [(ledger.BIGINT_MAX,)]
    with pytest.raises(Exception, match="beyond bigint"):
        ledger.summarize_ledger(ledger_rows(spark, *max_value_rows)).collect()


def test_forecast_has_zero_residual_for_large_table_with_linear_growth(spark):
    month_offsets = {
        "202301": -13,
        "202303": -11,
        "202304": -10,
        "202311": -3,
        "202312": -2,
        "202401": -1,
    }
    history_df = ledger_rows(
        spark, *[(period, "a", 2**52 + 3 * x, 0) for period, x in month_offsets.items()]
    )
    assert collect_sorted_tuples(ledger.forecast_volumes(history_df, "202402")) == [
        ("erp", "a", 6, 3.0, 2.0**52, 0.0)
    ]
