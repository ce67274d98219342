"""Report tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

from datetime import date, datetime, timedelta

import pytest

from playtally.operators.geography import ratio_desc_order
from playtally.plans import all_queries
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_message,
    make_play,
    rows_of,
    stored,
    make_df_from_tuples,
)

MONDAY = date(2025, 3, 10)
MARCH = date(2025, 3, 1)


def week_start(week_offset):
    return MONDAY + timedelta(weeks=week_offset)


def make_titled_plays(title, count=1, time=make_timestamp(), **overrides):
    """Return ``count`` plays with ``title`` as both song ID and title, and no artist by default."""
    return [stored(title, time, **{"title": title, "artist": None} | overrides)] * count


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, plays=(), **tables):
        return all_queries()[name](
            spark, write_tables(tmp_path, song_plays=plays, **tables)
        )

    return run_query


def test_summary_rates_exclude_nulls(run):
    plays = [
        stored(duration_ms=2**31 - 1),
        stored("", make_timestamp(60), completed=False, duration_ms=-1, user_id=None),
        stored(completed=None, duration_ms=None, country="us"),
        {},
    ]
    totals = (
        4,
        2,
        1,
        1,
        0.5,
        2**31 - 2,
        2.0**30 - 1,
        make_timestamp(),
        make_timestamp(60),
    )
    assert rows_of(run("summary_statistics", plays)) == [totals]
    assert rows_of(run("country_summary", plays)) == [
        ("US", 2, 0.5, 1, 0.5, 2**31 - 2, 2.0**30 - 1),
        ("us", 1, 0.25, 1, None, None, None),
        (None, 1, 0.25, 0, None, None, None),
    ]


def test_charts_break_ties_by_code_point_with_nulls_last(run):
    sunday = make_timestamp(-720, seconds=-1)
    plays = (
        make_titled_plays("b")
        + make_titled_plays("B")
        + make_titled_plays("B", artist="x")
    )
    plays += make_titled_plays("b", 2, sunday) + make_titled_plays(None, 9)
    assert rows_of(run("weekly_chart", plays)) == [
        (week_start(-1), 1, "b", None, 2, 1),
        (MONDAY, 1, "B", "x", 1, 1),
        (MONDAY, 2, "B", None, 1, 1),
        (MONDAY, 3, "b", None, 1, 1),
    ]
    assert rows_of(run("monthly_chart", plays)) == [
        (MARCH, 1, "b", None, 3, 0.6),
        (MARCH, 2, "B", "x", 1, 0.2),
        (MARCH, 3, "B", None, 1, 0.2),
    ]
    assert rows_of(run("country_top_song", plays[:3] + plays[5:])) == [
        ("US", "B", "x", 1, 3)
    ]


def test_comparison_rank_is_not_limited_to_top_ten(run):
    repeat_plays = [
        row
        for title in "ABCDEFGHIJ"
        for row in make_titled_plays(title, 5, country=None)
    ]
    plays = (
        repeat_plays
        + make_titled_plays("K", country="FR")
        + make_titled_plays("K", user_id="U2", country="FR")
    )
    assert rows_of(run("weekly_country_chart", plays)) == [
        (MONDAY, "FR", 1, "K", None, 2, 11)
    ]
    assert rows_of(run("fair_weekly_chart", plays))[:2] == [
        (MONDAY, 1, "K", None, 2, 11),
        (MONDAY, 2, "A", None, 1, 1),
    ]


def test_missing_week_ends_chart_run(run):
    titles_by_week = {0: "AAB", 1: "ABB", 2: "B", 4: "B"}
    plays = [
        make_titled_plays(title, 1, make_timestamp(days=7 * n))[0]
        for n in titles_by_week
        for title in titles_by_week[n]
    ]
    movements = rows_of(run("weekly_chart_movement", plays))
    assert [(row[2], *row[5:]) for row in movements] == [
        ("A", None, "new"),
        ("B", None, "new"),
        ("B", 2, "up"),
        ("A", 1, "down"),
        ("B", 1, "same"),
        ("B", None, "return"),
    ]
    assert rows_of(run("chart_runs", plays)) == [
        ("A", None, 2, 1, 1, week_start(0), week_start(1), 2),
        ("B", None, 4, 1, 3, week_start(0), week_start(4), 3),
    ]


def test_catalog_artist_takes_precedence_over_play_artist(run):
    catalog = [
        {"song_id": song, "title": song, "artist": "Listed", "weight": 5}
        for song in "ACD"
    ]
    plays = (
        make_titled_plays("A", 3)
        + make_titled_plays("B", artist="Own")
        + make_titled_plays("B", artist="Own", user_id="U2")
    )
    assert rows_of(run("monthly_artist_chart", plays, song_catalog=catalog)) == [
        (MARCH, 1, "Own", 2, 1, 2),
        (MARCH, 2, "Listed", 1, 1, 3),
    ]
    short_plays = make_titled_plays("A", duration_ms=29_999)
    payouts = run("artist_payout_shares", plays + short_plays, song_catalog=catalog)
    assert_same_rows(
        payouts, [(MARCH, "Listed", 3, 0.6, 0.375), (MARCH, "Own", 2, 0.4, 0.625)]
    )
    plays += make_titled_plays("C", artist="Listed")
    assert rows_of(run("catalog_mismatch_audit", plays, song_catalog=catalog)) == [
        ("A", "mismatch", 3, 1, 3),
        ("B", "unlisted", 2, 1, None),
        ("C", "ok", 1, 1, 0),
        ("D", "unplayed", 0, 0, 0),
    ]


def test_trailing_windows_include_their_last_day(run):
    past_plays = [
        stored(time=make_timestamp(days=-1 - age)) for age in (6, 7, 13, 14, 29, 30)
    ]
    boundary_plays = [
        stored("S2", make_timestamp(-720, seconds=-1)),
        stored("S3", make_timestamp(-720)),
    ]
    expected = [("S1", 1, 2, 5, -0.5, 6), ("S2", 1, 0, 1, None, 0)]
    assert rows_of(run("trailing_song_plays", past_plays + boundary_plays)) == expected


def test_null_group_is_distinct_from_subtotal(run):
    totals = run("country_device_totals", [stored(), stored(device=None)])
    assert rows_of(totals, "level", "country", "device", "plays", "listeners") == [
        ("all", None, None, 2, 1),
        ("country", "US", None, 2, 1),
        ("country_device", "US", "mobile", 1, 1),
        ("country_device", "US", None, 1, 1),
        ("device", None, "mobile", 1, 1),
        ("device", None, None, 1, 1),
    ]


def test_favourites_require_ten_plays_but_shares_use_all_plays(run):
    plays = (
        make_titled_plays("A", 10)
        + make_titled_plays("B", 10)
        + make_titled_plays("B", 9, country="FR")
        + make_titled_plays("C", country="FR")
    )
    expected = [("US", 1, "A", 10, 1.5), ("US", 2, "B", 10, 15 / 19)]
    assert_same_rows(run("country_favourites", plays), expected)


def test_ratio_ordering_is_exact_beyond_double_precision(spark):
    fractions = [(10**17 - 2, 10**17 - 1), (10**17, 10**17 + 1), (10**17 - 1, 10**17)]
    assert len({numerator / denominator for numerator, denominator in fractions}) == 1
    df = make_df_from_tuples(spark, fractions, "part bigint, whole bigint")
    ordered = df.orderBy(*ratio_desc_order("part", "whole")).collect()
    assert list(map(tuple, ordered)) == sorted(fractions, reverse=True)


def test_heatmap_uses_event_time_and_includes_empty_cells(run):
    cells = rows_of(
        run("listening_heatmap", [stored(hour=3), stored(time=make_timestamp(-721))])
    )
    assert len(cells) == 168
    assert [cell for cell in cells if cell[3]] == [
        ("US", 1, 12, 1, 0.5),
        ("US", 7, 23, 1, 0.5),
    ]


def test_country_spread_first_week_ends_after_168_hours(run):
    times = [
        make_timestamp(1),
        make_timestamp(1, seconds=-1, days=7),
        make_timestamp(1, days=7),
    ]
    plays = [
        stored(),
        stored(country="FR"),
        *[stored(time=time, country="DE") for time in times],
    ]
    assert rows_of(run("song_country_spread", plays)) == [
        ("S1", "DE", make_timestamp(1), 3, 60, 2, 3),
        ("S1", "FR", make_timestamp(), 1, 0, 1, 1),
        ("S1", "US", make_timestamp(), 2, 0, 1, 1),
    ]


def test_active_listener_lookback_includes_plays_before_report_start(run):
    plays = [stored(time=datetime(2024, 12, 24)), stored(time=datetime(2025, 1, 23))]
    metrics_by_day = {
        row[0].isoformat(): row[1:] for row in rows_of(run("active_listeners", plays))
    }
    assert len(metrics_by_day) == 70
    assert (metrics_by_day["2024-12-30"], metrics_by_day["2024-12-31"]) == (
        (0, 1, 1, 0),
        (0, 0, 1, 0),
    )
    assert (metrics_by_day["2025-01-23"], metrics_by_day["2025-02-22"]) == (
        (1, 1, 1, 0),
        (0, 0, 0, 0),
    )


def test_retention_and_growth_count_reactivated_listeners(run):
    plays = [
        stored(),
        stored(),
        stored(user_id=""),
        stored(user_id=None),
        stored(time=make_timestamp(days=14)),
    ]
    cohort = [(MONDAY, 0, 2, 2, 1), (MONDAY, 2, 1, 2, 0.5)]
    assert rows_of(run("listener_retention", plays)) == cohort
    assert rows_of(run("listener_growth", plays)) == [
        (week_start(0), 2, 2, 0, 0, 0),
        (week_start(1), 0, 0, 0, 0, 2),
        (week_start(2), 1, 0, 0, 1, 0),
    ]


def test_recap_selects_each_favourite_independently(run):
    plays = (
        make_titled_plays("B")
        + make_titled_plays("A", time=make_timestamp(days=1))
        + make_titled_plays(None, 3, device="tablet")
    )
    expected = ("U1", MARCH, 5, 2, 2, 300_000, "A", None, "tablet")
    assert rows_of(run("listener_recap", plays)) == [expected]


def test_gap_of_exactly_30_minutes_does_not_split_session(run):
    plays = (
        make_titled_plays("B")
        + make_titled_plays("A", 2)
        + make_titled_plays("C", 1, make_timestamp(30))
        + make_titled_plays("A", 1, make_timestamp(60, seconds=1))
    )
    assert rows_of(run("listening_sessions", plays)) == [
        ("U1", 1, make_timestamp(), make_timestamp(30), 4, 4, 3, 240_000),
        (
            "U1",
            2,
            make_timestamp(60, seconds=1),
            make_timestamp(60, seconds=1),
            1,
            1,
            1,
            60_000,
        ),
    ]
    assert rows_of(run("song_transitions", plays)) == [
        ("A", 1, "B", 1, 1),
        ("B", 1, "C", 1, 1),
    ]


def test_concurrency_treats_adjacent_plays_as_disjoint_and_spans_midnight(run):
    plays = [
        stored(),
        stored(time=make_timestamp(1)),
        stored(duration_ms=0),
        stored(time=make_timestamp(719.5)),
    ]
    peaks = [
        (MONDAY, 1, make_timestamp()),
        (make_timestamp(720).date(), 1, make_timestamp(720)),
    ]
    assert rows_of(run("peak_concurrency", plays)) == peaks


def test_abuse_detection_flags_twenty_distinct_plays_and_ignores_retries(run):
    plays = [stored(time=make_timestamp(n)) for n in range(20)] + [
        stored(user_id="U2")
    ] * 30
    expected = (MONDAY, "U1", "S1", 20, make_timestamp(), make_timestamp(19), 20 / 21)
    assert_same_rows(run("repeat_play_abuse", plays), [expected])


def test_median_duration_averages_middle_values_for_even_count(run):
    plays = [stored(duration_ms=ms) for ms in (1, 2, 5, 100, None)] + [
        {"song_id": "S2"}
    ]
    assert rows_of(run("song_engagement", plays)) == [
        ("S1", 5, 1, 1, 1.0, 1, 100, 27.0, 3.5),
        ("S2", 1, 0, 0, None, None, None, None, None),
    ]


def test_song_ids_are_grouped_transitively_by_normalized_name(run):
    song_titles = [("S3", "One"), ("S2", " ONE "), ("S2", "Two"), ("S10", "two")]
    song_titles += [("S4", " "), ("S5", " ")]
    groups = run(
        "song_identity_groups",
        [stored(song, title=title) for song, title in song_titles],
    )
    component_rows = [(song, "S10", 3, 4) for song in ("S10", "S2", "S3")]
    assert rows_of(groups) == [*component_rows, ("S4", "S4", 1, 1), ("S5", "S5", 1, 1)]


def test_data_quality_range_bounds_are_inclusive(run):
    plays = [stored(duration_ms=ms) for ms in (29_999, 30_000, 300_000, 300_001)]
    plays += [stored("", user_id="", device="Mobile", country=" US"), {}, {}]
    expected = [(MONDAY, 5, 0, 1, 1, 2, 1, 1, 0), (None, 2, 2, 2, 2, 0, 0, 0, 1)]
    assert rows_of(run("lake_quality_by_day", plays)) == expected


def test_missing_hours_span_midnight_and_extend_to_range_bounds(run):
    plays = [
        stored(time=datetime(2024, 12, 31, 1)),
        stored(time=datetime(2025, 1, 5), hour=24),
    ]
    assert rows_of(run("lake_missing_hours", plays)) == [
        (datetime(2024, 12, 30), datetime(2024, 12, 31, 1), 25),
        (datetime(2024, 12, 31, 2), datetime(2025, 3, 10), 70 * 24 - 26),
    ]


def test_windows_include_start_and_exclude_end(run):
    plays = [
        stored(),
        stored(time=make_timestamp(60, seconds=-1)),
        stored(time=make_timestamp(60)),
        stored(completed=None),
    ]
    columns = ["window_start", "play_count"]
    assert rows_of(run("trending_replay", plays), *columns) == [
        (make_timestamp(), 2),
        (make_timestamp(60), 1),
    ]
    counts_by_start = {-20: 1, -10: 1, 0: 1, 30: 1, 40: 2, 50: 2, 60: 1}
    expected_sliding = [
        (make_timestamp(start), count) for start, count in counts_by_start.items()
    ]
    assert rows_of(run("trending_replay_sliding", plays), *columns) == expected_sliding


def test_watermark_advances_only_from_strictly_earlier_arrivals(run):
    event_and_arrival_times = [
        (make_timestamp(20), make_timestamp(30)),
        (make_timestamp(5), make_timestamp(30)),
        (make_timestamp(5), make_timestamp(31)),
        (make_timestamp(10), make_timestamp(31)),
    ]
    messages = [
        make_message(make_play(time=time), n, arrival)
        for n, (time, arrival) in enumerate(event_and_arrival_times)
    ]
    expected = [
        (1, 4, 1, 1, 0.25),
        (10, 4, 1, 1, 0.25),
        (60, 4, 0, 0, 0),
        (1440, 4, 0, 0, 0),
    ]
    assert rows_of(run("watermark_loss_audit", play_messages=messages)) == expected


def test_delay_counts_as_late_only_above_threshold(run):
    arrivals = [make_timestamp(), make_timestamp(10), make_timestamp(10, seconds=1)]
    messages = [
        make_message(make_play(), n, arrival) for n, arrival in enumerate(arrivals)
    ]
    ingest_stats = run("intake_rate_and_lag", play_messages=messages)
    metrics = rows_of(
        ingest_stats, "messages", "peak_30s", "late_messages", "max_lag_ms"
    )
    assert metrics == [(3, 2, 1, 601_000)]
    expected = [(1, 1, 1, 1), (10, 1, 1, 0), (60, 1, 1, 0), (1440, 1, 1, 0)]
    assert rows_of(run("retry_delay_audit", play_messages=messages[:2])) == expected


def test_clock_audit_reports_even_small_positive_skew(run):
    messages = [
        make_message(make_play(time=make_timestamp(skew_minutes)), n)
        for n, skew_minutes in enumerate((-5, 0, 7, 60))
    ]
    expected = [
        (make_timestamp(), 15, 1, 1, 420, 0.25),
        (make_timestamp(), 60, 1, 1, 3600, 0.25),
    ]
    assert rows_of(run("sender_clock_audit", play_messages=messages)) == expected


def test_numbers_rejected_by_decoder_are_reported_as_schema_drift(run):
    values = [
        {"duration_ms": number} for number in (2**31 - 1, 2**31, 10**30, 1.5, 2.0)
    ]
    values += ['{"device": "a", "device": "b"}', "[1]", None, "{}"]
    messages = [make_message(value, n) for n, value in enumerate(values)]
    fields = run("message_field_audit", play_messages=messages)
    assert rows_of(fields, "field", "json_type", "declared_type", "messages") == [
        ("device", "repeated", "string", 1),
        ("duration_ms", "fraction", "int32", 2),
        ("duration_ms", "int32", "int32", 1),
        ("duration_ms", "larger integer", "int32", 2),
        (None, "unparsed", None, 2),
    ]


def test_backlog_carries_over_to_next_day(run):
    burst = [
        make_message(None, n, make_timestamp(719, seconds=40)) for n in range(30_000)
    ]
    daily_backlog = run(
        "intake_backlog_audit",
        play_messages=[*burst, make_message(None, 30_000, make_timestamp(days=2))],
    )
    assert rows_of(
        daily_backlog.filter("cap = 10"), "date", "messages", "peak_backlog"
    ) == [
        (MONDAY, 30_000, 30_000),
        (make_timestamp(days=1).date(), 0, 29_990),
        (make_timestamp(days=2).date(), 1, 29_990 - 28_800),
    ]


def test_messages_with_nan_or_infinity_are_malformed(run):
    values = [
        make_play(extra=float("nan")),
        make_play(duration_ms=float("inf")),
        make_play(extra="NaN"),
    ]
    messages = [make_message(value, n) for n, value in enumerate(values)]
    validated = run("validated_ingest_stream", play_messages=messages)
    outcomes = rows_of(validated, "msg_offset", "outcome")
    assert outcomes == [(0, "malformed"), (1, "malformed"), (2, "accepted")]


def test_account_sharing_requires_overlap_across_countries_or_devices(run):
    plays = [
        *[stored(time=make_timestamp(28), duration_ms=10**9)] * 2,
        stored(time=make_timestamp(29), duration_ms=120_000, country="FR"),
        stored(time=make_timestamp(30), duration_ms=1, device=""),
        stored(time=make_timestamp(33), device="tablet"),
        stored(user_id="U2"),
        stored(user_id="U2", time=make_timestamp(1), country="FR"),
        stored(user_id="U2", device=None),
    ]
    assert rows_of(run("shared_account_audit", plays)) == [
        ("U1", 360_000, 120_000, 3, make_timestamp(29))
    ]
