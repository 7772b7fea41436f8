"""Validate sketches, rankings and models against exact results and held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from flightfold.analytics import network, punctuality, summaries
from flightfold.defaults import DELAY_SCORING_FROM, LOAD_SCORING_FROM, utc
from flightfold.models import anomalies, delays
from flightfold.plain_sql import load_plain_sql
from tests.compare import assert_same_rows, connect_duckdb, rows, values
from tests.made_up import entry, write_tables
from tests.test_operators import reference_pagerank


@pytest.fixture(params=["odd", "sample"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def query_voyage_states(location: str, query: str):
    return connect_duckdb(location).sql(
        f"WITH states AS ({load_plain_sql('voyage_states')}) {query}"
    )


def test_traffic_rank_matches_reference_pagerank(spark, location):
    routes = connect_duckdb(location).sql(
        """SELECT leg_dep_apt, leg_arr_apt, count(DISTINCT flight_transid)
        FROM status_legs JOIN status_flights ON flight_id = leg_flight_id
        WHERE flight_kind = 'U' AND leg_dep_apt != leg_arr_apt GROUP BY ALL"""
    )
    scores = dict(values(network.airport_traffic_rank(spark, location)))
    assert scores == pytest.approx(reference_pagerank(routes.fetchall(), 20), abs=1e-12)


def test_approx_distinct_voyage_counts_are_within_tolerance(spark, location):
    exact = connect_duckdb(location).sql(
        """SELECT airport_iata, period, start, count(*), count(DISTINCT voyageid) FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS period,
                unnest([day, monday, first]) AS start
            FROM (
                SELECT *, lastupdated::DATE AS day, date_trunc('week', day)::DATE AS monday,
                    min(day) OVER (PARTITION BY airport_iata) AS first
                FROM schedule_log WHERE voyageid IS NOT NULL AND airport_iata IS NOT NULL
            )
        ) GROUP BY ALL"""
    )
    expected = {row[:4]: row[4] for row in exact.fetchall()}
    estimates = {
        row[:4]: row[4]
        for row in values(summaries.approx_changed_voyages(spark, location))
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_delay_quantiles_are_within_rank_tolerance(spark, location):
    exact = dict(
        query_voyage_states(
            location,
            """SELECT airline_iata, list_sort(list((epoch_us(atd) - epoch_us(std)) / 6e7))
            FROM states WHERE arr_dep = 'D' AND codeshare = 0 AND airline_iata IS NOT NULL
                AND atd IS NOT NULL AND std IS NOT NULL GROUP BY ALL""",
        ).fetchall()
    )
    actual = values(punctuality.approx_delay_quantiles(spark, location))
    assert {row[0]: row[1] for row in actual} == {
        key: len(group) for key, group in exact.items()
    }
    for airline, size, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(exact[airline], value), bisect_right(exact[airline], value)
            )
            assert any(
                abs(rank + 1 - probability * size) <= 0.01 * size + 1 for rank in ranks
            )


def test_loaded_name_filter_has_no_false_negatives(spark, location):
    ledger = values(
        connect_duckdb(location).sql("FROM file_ledger"), "ledger", "file_name"
    )
    loaded, downloaded = (
        {name for kind, name in ledger if kind == f"status_{stage}"}
        for stage in ("loaded", "download")
    )
    maybe_loaded = dict(values(summaries.loaded_name_filter(spark, location)))
    assert set(maybe_loaded) == downloaded
    assert all(maybe_loaded[name] for name in downloaded & loaded)
    assert sum(maybe_loaded[name] for name in downloaded - loaded) <= 3


def test_arrival_model_handles_long_delays_and_labels_off_by_one_day(spark, tmp_path):
    def make_arrival(voyage_id: int, day: int, delay: timedelta) -> dict:
        std = utc(2024, 3, day, 8)
        sta = utc(2024, 3, day, 10)
        times = dict(flight_date=std.date(), std=std, atd=std, sta=sta, ata=sta + delay)
        return dict(
            voyageid=str(voyage_id), feed="O", lastupdated=sta, arr_dep="A", **times
        )

    log = [
        make_arrival(n, 1, timedelta(days=n % 3 - 1, minutes=90)) for n in range(150)
    ]
    location = write_tables(
        tmp_path, schedule_log=[*log, make_arrival(-1, 25, timedelta())]
    )
    assert values(delays.arrival_delay_model(spark, location)) == [
        ("-1", pytest.approx(90, abs=3))
    ]


def test_departure_model_ranks_late_flights_higher(spark, data_folder):
    location = str(data_folder / "sf0.1")
    risks = dict(values(delays.late_departure_model(spark, location)))
    labels = query_voyage_states(
        location,
        f"""SELECT voyageid, flight_date >= '{DELAY_SCORING_FROM}' AS held_out,
            (epoch(atd - std) > 900)::DOUBLE AS late
        FROM states WHERE arr_dep = 'D' AND flight_date IS NOT NULL AND std IS NOT NULL""",
    ).df()
    assert set(risks) == set(labels.voyageid[labels.held_out])
    assert (
        abs(np.mean(list(risks.values())) - labels.late[~labels.held_out].mean()) <= 0.1
    )
    holdout = labels[labels.held_out].dropna()
    ranks = holdout.voyageid.map(risks).rank()
    n_late = holdout.late.sum()
    auc = (ranks[holdout.late == 1].sum() - n_late * (n_late + 1) / 2) / (
        n_late * (len(holdout) - n_late)
    )
    assert auc >= 0.64


@pytest.mark.parametrize(
    "query, outcomes",
    [
        (
            delays.arrival_delay_model,
            ["ata", "down_time", "on_time", "destination_status"],
        ),
        (
            delays.late_departure_model,
            ["atd", "etd", "off_time", "out_time", "origin_status"],
        ),
    ],
)
def test_predictions_have_no_target_leakage(spark, odd, tmp_path, query, outcomes):
    baseline_df = query(spark, odd, date(2024, 3, 20))
    scored_ids = {row["voyageid"] for row in rows(baseline_df)}
    log = rows(connect_duckdb(odd).sql("FROM schedule_log"))
    masked = [
        row | dict.fromkeys(outcomes) if row["voyageid"] in scored_ids else row
        for row in log
    ]
    assert scored_ids and None not in dict(values(baseline_df)).values()
    assert_same_rows(
        baseline_df,
        query(spark, write_tables(tmp_path, schedule_log=masked), date(2024, 3, 20)),
    )


def test_flags_injected_anomalies_and_ongoing_outage_but_not_nightly_gaps(
    spark, tmp_path
):
    rng, files = np.random.default_rng(3), []
    drop_hour, spike_hour, small_files_hour = (
        utc(2024, 3, 18, hour) for hour in (9, 12, 15)
    )
    for hour in (utc(2024, 3, 1) + timedelta(hours=step) for step in range(20 * 24)):
        count = {drop_hour: 2, spike_hour: 150}.get(
            hour, rng.integers(25, 35) if hour.hour >= 6 else 0
        )
        metadata = dict(
            modified_at=hour, size_bytes=40 if hour == small_files_hour else 5000
        )
        files += [
            entry("archive/status", f"{hour} {n}", **metadata) for n in range(count)
        ]
    location = write_tables(tmp_path, stored_files=files)
    scores = anomalies.feed_anomaly_scores(spark, location, now=utc(2024, 3, 21, 7, 30))
    assert values(scores.where("is_anomaly"), "hour_start", "measure") == [
        (drop_hour, "files"),
        (spike_hour, "files"),
        (small_files_hour, "file_size"),
        (utc(2024, 3, 21, 6), "files"),
    ]
