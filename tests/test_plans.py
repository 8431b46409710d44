"""Plan shape: date bounds reach the Parquet scans and no Python runs in the hot path."""

import contextlib
import io

from lotstats.operators import ages as A
from lotstats.operators import stays as S
from lotstats.plans.params import AS_OF, QUARTER_END, QUARTER_START
from lotstats.sources.tables import load_sources


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_bounds_are_pushed_to_scans(spark, data_root):
    stays = S.stay_records(load_sources(spark, f"{data_root}/sf0.001"))
    plan = _plan(A.vehicle_ages(stays, QUARTER_START, QUARTER_END, as_of=AS_OF))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "ReadSchema" in block]
    receiving = next(s for s in scans if "vehicle_receiving" in s)
    release = next(s for s in scans if "vehicle_release" in s)
    pushed = {name: next(line for line in block.splitlines() if line.startswith("PushedFilters"))
              for name, block in (("receiving", receiving), ("release", release))}
    assert "LessThan(receiving_date_time" in pushed["receiving"]
    assert "GreaterThanOrEqual(release_date_time" in pushed["release"]
    for scan in scans:
        schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
        assert "remarks" not in schema and "loaded_at" not in schema


def test_no_python_evaluation(spark, data_root):
    stays = S.stay_records(load_sources(spark, f"{data_root}/sf0.001"))
    plan = _plan(A.age_fact(stays, QUARTER_START, QUARTER_END, as_of=AS_OF))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "Generate" in plan
