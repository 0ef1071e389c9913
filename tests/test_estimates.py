"""Validate approximate aggregates against exact values, and model scores on held-out bookings."""

from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from tests.samples import booking, make_record
from tests.support import collect_dicts, stated, read_rows, collect_tuples, write_tables
from wayledger.insights import cancellation
from wayledger.insights.queries import cancellation_risk, flag_misread_amounts
from wayledger.metrics.queries import approx_distinct_customers
from wayledger.telemetry.queries import approx_duration_p95


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def folder(request, data_root) -> str:
    """Return each dataset path, including the largest since sketches are exact on small inputs."""
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    return request.getfixturevalue(f"{request.param}_dir")


def test_customer_estimates_are_within_five_percent(spark, folder):
    rows = [
        tuple(row.values())
        for row in stated(folder, "exact_distinct_customers").to_pylist()
    ]
    exact = {row[:-1]: row[-1] for row in rows}
    estimated = {
        row[:-1]: row[-1]
        for row in collect_tuples(approx_distinct_customers(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_p95_rank_error_is_within_one_percent(spark, folder):
    groups = defaultdict(list)
    for point in stated(folder, "windowed_points").to_pylist():
        if (point["namespace"], point["metric_name"]) == ("function", "Duration"):
            groups[point["window_start"], point["dimension"]].append(point["value"])
    for start, component, count, maximum, p95 in collect_tuples(
        approx_duration_p95(spark, folder)
    ):
        values = np.array(groups.pop((start.replace(tzinfo=None), component)))
        assert (count, maximum) == (len(values), values.max()) and p95 in values
        assert (values <= p95).mean() >= 0.94 and (values < p95).mean() <= 0.96
    assert not groups


def test_cancellation_risk_auc_and_calibration_on_held_out_bookings(spark, data_dir):
    result = cancellation_risk(spark, data_dir)
    scored = collect_dicts(result)
    wide_rows = stated(data_dir, "build_booking_analytics").to_pylist()
    holdout_ids = [
        row["booking_id"] for row in wide_rows if (row["booking_year"] or 0) >= 2026
    ]
    assert sorted(row["booking_id"] for row in scored) == sorted(holdout_ids)

    cancelled_risks, confirmed_risks = (
        np.array([row["risk"] for row in scored if row["status"] == status])
        for status in ("cancelled", "confirmed")
    )
    auc = (np.sign(cancelled_risks[:, None] - confirmed_risks).mean() + 1) / 2
    assert auc >= 0.62
    assert np.append(cancelled_risks, confirmed_risks).mean() == pytest.approx(
        len(cancelled_risks) / (len(cancelled_risks) + len(confirmed_risks)), abs=0.03
    )
    assert cancellation.quality(result).first().auc == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize(
    "past", [[], ["confirmed"], ["confirmed", "cancelled", "cancelled"]]
)
def test_scores_all_recent_bookings_without_label_leakage(spark, tmp_path, past):
    recent = [
        {"status": "cancelled"},
        {"status": "confirmed"},
        {
            "status": None,
            "product_type": None,
            "destination_city": "Unseen",
            "total_amount": None,
        },
        {"total_amount": float("nan")},
        {"total_amount": -1.0},
    ]
    bookings = [
        booking(f"P{n}", status=status, total_amount=50.0 + n)
        for n, status in enumerate(past)
    ]
    bookings += [
        booking(f"R{n}", booking_date="2027-1-1", **overrides)
        for n, overrides in enumerate(recent)
    ]
    scored_df = cancellation_risk(spark, write_tables(tmp_path, {"bookings": bookings}))
    risks = dict(collect_tuples(scored_df.select("booking_id", "risk")))
    assert len(risks) == len(recent) and all(0 < risk < 1 for risk in risks.values())
    assert risks["R0"] == risks["R1"]


def test_expected_amounts_approximate_segment_medians(spark, folder):
    totals = defaultdict(list)
    for row in stated(folder, "kept_bookings").to_pylist():
        if (row["total_amount"] or 0) > 0:
            totals[row["product_type"], row["destination_city"]].append(
                row["total_amount"]
            )
    medians = {
        segment: median(values)
        for segment, values in totals.items()
        if len(values) >= 50
    }
    segments = {
        (row["run_id"], row["line_no"]): (row["product_type"], row["destination_city"])
        for row in read_rows(folder, "incoming_records")
    }
    expected_by_segment = {}
    for run_id, line_no, _, total, expected, is_suspect in collect_tuples(
        flag_misread_amounts(spark, folder)
    ):
        segment = segments.pop((run_id, line_no))
        assert expected_by_segment.setdefault(segment, expected) == expected > 0
        assert expected == pytest.approx(medians.get(segment, expected), rel=0.25)
        assert is_suspect == (not expected / 10 <= total <= expected * 10)
    assert not segments


def test_expected_amount_is_positive_without_training_data(spark, tmp_path):
    folder = write_tables(tmp_path, {"incoming_records": [make_record("r", 1, "N1")]})
    assert flag_misread_amounts(spark, folder).first().expected_amount > 0
