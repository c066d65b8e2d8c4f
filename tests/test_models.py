"""Test models for held-out accuracy, data leakage and handling of degenerate input."""

import json
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fenceline.models import queries
from fenceline.models.accounts import rank_anomalous_days
from fenceline.models.clusters import cluster_addresses
from fenceline.models.forecast import forecast_week
from fenceline.models.hostility import score_addresses
from fenceline.schemas import FIREWALL, VPN
from fenceline.sources.tables import read_log, read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_log_df,
    collect_rows,
    query_named_statement,
    make_table_df,
)

TEST_FROM = date(2025, 3, 9)
WEEK_START = date(2025, 3, 10)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


def test_every_address_has_role_label_and_score(spark, data_dir):
    expected = query_named_statement(
        data_dir,
        "firewall_log",
        """SELECT src_ip, if(early IS NOT NULL, 'train', if(ever IS NOT NULL, 'test', 'unlabeled')),
                  coalesce(early, ever)
           FROM (SELECT src_ip, max(hostile) FILTER (reviewed_at < '2025-03-09') AS early, max(hostile) AS ever
                 FROM t LEFT JOIN ip_verdicts ON ip = src_ip WHERE src_ip IS NOT NULL GROUP BY ALL)""",
    )
    scored = collect_rows(queries.hostile_ip_classifier(spark, data_dir))
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= score <= 1 for *_, score in scored)


def test_classifier_reports_auc_above_denial_share_baseline(
    spark, large_sample_dir, tmp_path
):
    test_pdf = (
        queries.hostile_ip_classifier(spark, large_sample_dir, str(tmp_path))
        .where("role = 'test'")
        .toPandas()
    )
    metrics = json.loads(
        (tmp_path / "models" / "hostile_ip_classifier.json").read_text()
    )
    exact_auc = area_under_curve(test_pdf.score.values, test_pdf.label.values)
    assert metrics["score_auc"] == pytest.approx(exact_auc, abs=0.002)
    assert metrics["score_auc"] > metrics["denial_share_auc"] > 0.5


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    firewall_df = read_log(spark, sample_dir, FIREWALL)
    verdicts_df = read_table(spark, sample_dir, "ip_verdicts")
    flipped_df = verdicts_df.withColumn(
        "hostile", expr("hostile = (date(reviewed_at) < '2025-03-09')")
    )
    results = (
        score_addresses(firewall_df, labels_df, TEST_FROM)
        for labels_df in (verdicts_df, flipped_df)
    )
    scores = [collect_rows(result.rows, "src_ip", "score") for result in results]
    assert_same_rows(*scores)


def test_classifier_falls_back_to_denial_share_without_labels(spark):
    firewall_df = make_log_df(
        spark, FIREWALL, {"src_ip": "a", "action": "deny"}, {"src_ip": "b"}
    )
    result = score_addresses(
        firewall_df, make_table_df(spark, "ip_verdicts", []), TEST_FROM
    )
    assert dict(collect_rows(result.rows, "src_ip", "score")) == {"a": 0.75, "b": 0.25}
    assert result.metrics == {
        "score_auc": None,
        "denial_share_auc": None,
        "method": "denial_share",
        "smaller_training_class": 0,
    }


def test_classifier_trains_with_two_labels_per_class(spark):
    ssh_probes = ({"src_ip": ip, "dst_port": "22"} for ip in "abx")
    denials = ({"src_ip": ip, "action": "deny"} for ip in "cdy")
    verdicts_df = make_table_df(
        spark, "ip_verdicts", [(ip, ip in "ab", datetime(2025, 3, 1)) for ip in "abcd"]
    )
    result = score_addresses(
        make_log_df(spark, FIREWALL, *ssh_probes, *denials), verdicts_df, TEST_FROM
    )
    scores = dict(collect_rows(result.rows, "src_ip", "score"))
    assert scores["x"] > 0.5 > scores["y"]
    assert (result.metrics["method"], result.metrics["smaller_training_class"]) == (
        "logistic_regression",
        2,
    )


def test_clusters_are_compact_and_non_empty(spark, sample_dir):
    clusters_pdf = queries.source_behavior_clusters(spark, sample_dir).toPandas()
    points = np.column_stack(
        [
            np.log(clusters_pdf.events),
            clusters_pdf.denied / clusters_pdf.events,
            np.log1p(clusters_pdf.ports),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters_pdf.cluster) == set(range(5))
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.99
    assert ((points - centroids[clusters_pdf.cluster]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()


def test_every_address_is_clustered_by_exact_counts(spark, data_dir):
    sql = """SELECT src_ip, count(), count() FILTER (outcome = 'DENY'), count(DISTINCT dst_port)
             FROM t WHERE src_ip IS NOT NULL GROUP BY ALL"""
    actual = collect_rows(queries.source_behavior_clusters(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in actual],
        query_named_statement(data_dir, "firewall_log", sql),
    )
    assert len({row[1:] for row in actual}) == len({row[1:4] for row in actual})


@pytest.mark.parametrize(("senders", "clusters"), [("a", 1), ("abc", 1), ("aabc", 2)])
def test_cluster_count_is_capped_by_distinct_points(spark, senders, clusters):
    clusters_df = cluster_addresses(
        make_log_df(spark, FIREWALL, *({"src_ip": ip} for ip in senders))
    )
    assert set(collect_rows(clusters_df, "cluster")) == {
        (cluster,) for cluster in range(clusters)
    }


def test_forecast_actuals_and_baseline_match_reference_sql(spark, data_dir):
    expected = query_named_statement(
        data_dir,
        "firewall_log",
        """SELECT device_id, strftime(start, '%Y-%m-%dT%H'), count() FILTER (date_trunc('hour', event_time) = start),
                  count() FILTER (hour(event_time) = hour(start)
                                  AND DATE '2025-03-10' - event_date BETWEEN 1 AND 21) / 21
           FROM t, range(TIMESTAMP '2025-03-10', TIMESTAMP '2025-03-17', INTERVAL 1 HOUR) AS hours (start)
           WHERE device_id IS NOT NULL GROUP BY device_id, start HAVING min(event_date) < '2025-03-10'""",
    )
    forecast_rows = collect_rows(queries.hourly_traffic_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in forecast_rows], expected)
    assert all(0 <= forecast < np.inf for *_, forecast in forecast_rows)


def test_forecast_outperforms_baseline_without_leakage(spark, sample_dir):
    firewall_df = read_log(spark, sample_dir, FIREWALL)
    result = forecast_week(firewall_df, WEEK_START)
    forecast_pdf = result.rows.toPandas()
    errors = {
        f"{name}_mse": ((forecast_pdf[name] - forecast_pdf.actual) ** 2).mean()
        for name in ("forecast", "baseline")
    }
    assert result.metrics == pytest.approx(errors)
    assert errors["forecast_mse"] < errors["baseline_mse"]
    history_only_result = forecast_week(
        firewall_df.where("event_date < '2025-03-10'"), WEEK_START
    )
    assert_same_rows(
        collect_rows(history_only_result.rows.drop("actual")),
        collect_rows(result.rows.drop("actual")),
    )


def test_forecast_uses_history_older_than_baseline_window(spark):
    old_events = [
        {"timestamp": timestamp_at(-day * 86400)}
        for day in range(40, 63)
        for _ in range(10)
    ]
    forecast_pdf = forecast_week(
        make_log_df(spark, FIREWALL, *old_events), WEEK_START
    ).rows.toPandas()
    assert len(forecast_pdf) == 168 and not forecast_pdf.baseline.any()
    assert list(forecast_pdf.forecast) == pytest.approx(
        [10 * hour.endswith("T12") for hour in forecast_pdf.hour]
    )


def test_compromised_account_ranks_above_roaming_and_new_users(spark):
    # Synthetic accounts: office workers, a roaming user with a new IP every day, and a new user.
    rng = random.Random(0)
    monday = datetime(2025, 3, 3)

    def make_login(user, day, hour=9, **fields):
        size = str(rng.randint(10**5, 10**6))
        return {
            "user": user,
            "timestamp": timestamp_at((24 * day + hour) * 3600, monday),
            "bytes_transferred": size,
            **fields,
        }

    baseline = [
        make_login(f"worker{n}", day, src_ip=f"192.0.2.{n}")
        for n in range(8)
        for day in range(20)
    ]
    roaming = [
        make_login("traveler", day, src_ip=f"198.51.100.{day}") for day in range(20)
    ]
    compromised = make_login(
        "worker3", 12, hour=2, src_ip="203.0.113.9", auth_method="MFA"
    )
    bulk_download = make_login(
        "worker5", 4, src_ip="192.0.2.5", bytes_transferred=str(10**10)
    )
    new_user = make_login("newcomer", 19, hour=3)
    vpn_df = make_log_df(
        spark,
        VPN,
        *baseline,
        *roaming,
        new_user,
        compromised,
        bulk_download,
        status="success",
    )

    days = rank_anomalous_days(vpn_df).collect()
    assert len(days) == 9 * 20 + 1
    assert [(day.rank, day.user, day.event_date.day) for day in days[:2]] == [
        (1, "worker3", 15),
        (2, "worker5", 7),
    ]
    assert days[1].main_signal == "volume"
    assert days[2].score < days[1].score / 4
