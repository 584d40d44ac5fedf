"""Edge-case tests for each job, using small synthetic inputs and hand-computed expected results."""

import datetime as dt
from math import log

import pytest

from drugweave.plans import (
    affinity,
    cleaning,
    connectivity,
    graph,
    mentions,
    quality,
    reports,
    search,
)
from tests.support import assert_rows, write_tables

PUBLICATION = "publication"
TRIAL = "clinical_trial"
parse_date = dt.date.fromisoformat


def drugs(*names):
    return [(row_no, None, name) for row_no, name in enumerate(names)]


def make_document_rows(*rows):
    """Build raw document rows, numbered from 0, from titles or (title, date, journal) tuples."""
    return [
        (row_no, None, *(row if isinstance(row, tuple) else [row]))
        for row_no, row in enumerate(rows)
    ]


def links(*rows):
    """Build saved link rows, numbered from 0, from (type, start node, end node[, date]) tuples."""
    return [(link_no, *row) for link_no, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. `raw_drugs` defaults to `aa` through `gg`."""

    def run_job(job, *args, **tables):
        tables.setdefault("raw_drugs", drugs("aa", "bb", "cc", "dd", "ee", "ff", "gg"))
        return job(spark, write_tables(tmp_path / "landed", **tables), *args)

    return run_job


def test_top_journals_includes_all_ties(run):
    publications = make_document_rows(
        ("AA bb", None, "X"),
        ("aa again", None, "x"),
        ("cc", None, "y"),
        ("aa", None, "z"),
        ("aa bb", None, "z"),
        ("aa bb cc", None, None),
    )
    top_df = run(
        mentions.top_journals,
        raw_publications=publications,
        raw_trials=make_document_rows(("dd", None, " y")),
    )
    assert_rows(top_df, [("x", 2), ("y", 2)])


def test_journal_dimension_excludes_dropped_rows_and_sorts_accents_after_z(run):
    journals_df = run(
        cleaning.journal_dimension,
        raw_publications=make_document_rows(
            ("t", None, "Étude"),
            ("T ", None, "only on a copy"),
            (None, None, "untitled"),
        ),
        raw_trials=make_document_rows(
            ("t", None, "Zeta"),
            (" ", None, "only on an untitled trial"),
            ("u", None, "étude"),
        ),
    )
    assert_rows(journals_df, [("untitled", 0), ("zeta", 1), ("étude", 2)])


def test_curate_trials_drops_untitled_rows_and_keeps_first_duplicate_with_its_nulls_and_raw_id(
    run,
):
    trials = [
        (0, "T0", None),
        (1, "T1", "\\xc2\\xad "),
        (2, "T2", "NA"),
        (9, "T9", "one", "2020-01-01", "x"),
    ]
    trials += [(5, " t5 ", "ONE"), (7, "NA", "Two", "3 May 2021", "X")]
    expected = [
        (5, " t5 ", "one", None, None),
        (7, None, "two", parse_date("2021-05-03"), "x"),
    ]
    assert_rows(run(cleaning.curate_trials, raw_trials=trials), expected)


def test_drug_profile_breaks_ties_by_name_and_keeps_unmentioned_drugs(run):
    profile_df = run(
        reports.drug_profile,
        raw_drugs=[(0, "A01", "aa"), (1, None, "bb")],
        raw_publications=make_document_rows(
            ("aa 1", "2020-03-01", "z"),
            ("aa 2", None, None),
            ("aa 3", "2019-01-01", None),
        ),
        raw_trials=make_document_rows(("aa 1", "2021-01-01", "y")),
    )
    expected = [
        ("aa", "A01", 3, 1, 2, parse_date("2019-01-01"), parse_date("2021-01-01"), "y")
    ]
    assert_rows(profile_df, [*expected, ("bb", None, 0, 0, 0, None, None, None)])


def test_journal_profile_ignores_null_journals_when_counting_exclusive_drugs(run):
    profile_df = run(
        reports.journal_profile,
        raw_publications=make_document_rows(
            ("aa bb", None, "x"),
            ("none", None, "x"),
            ("aa", None, None),
            ("nil", None, "z"),
        ),
        raw_trials=make_document_rows(("bb", None, "y"), ("aa", None, "x")),
    )
    assert_rows(
        profile_df,
        [
            ("x", 2, 1, 2, 2 / 3, 2, 1),
            ("y", 0, 1, 1, 1.0, 1, 0),
            ("z", 1, 0, 0, 0.0, 0, 0),
        ],
    )


def test_yearly_ranking_gives_ties_the_same_rank_and_leaves_gaps(run):
    rows = make_document_rows(
        ("aa bb", "2019-12-31", "x"),
        ("bb cc", "2019-01-01", "y"),
        ("aa", "2019-06-01", "z"),
        ("bb dd", "2021-01-01", "x"),
        ("ee", None, "x"),
        ("ff", "2021-01-01", None),
    )
    expected = [
        (2019, "x", 2, 2, 2, 1),
        (2019, "y", 2, 2, 2, 1),
        (2019, "z", 1, 1, 1, 3),
        (2021, "x", 2, 1, 3, 1),
    ]
    assert_rows(run(reports.yearly_journal_ranking, raw_publications=rows), expected)


def test_top_drugs_per_journal_is_limited_to_five(run):
    rows = make_document_rows(
        ("aa bb cc dd ee ff", None, "x"), ("ff", None, "x"), ("none", None, "x")
    )
    expected = [("x", "ff", 1, 2, 1.0), ("x", "aa", 2, 1, 0.5), ("x", "bb", 3, 1, 0.5)]
    expected += [("x", "cc", 4, 1, 0.5), ("x", "dd", 5, 1, 0.5)]
    assert_rows(run(reports.top_drugs_per_journal, raw_publications=rows), expected)


def test_atc_rollup_counts_each_document_once_per_class(run):
    rollup_df = run(
        reports.atc_rollup,
        raw_drugs=[(0, " a01bc ", "aa"), (1, "A01BD99", "bb"), (2, "A01B", "cc")],
        raw_publications=make_document_rows(("aa bb", None, "x"), ("bb", None, None)),
    )
    shared_rows = [
        (level, code, 2, 2, 2, 1) for level, code in ((1, "A"), (2, "A01"), (3, "A01B"))
    ]
    unknown_rows = [(level, "unknown", 1, 0, 0, 0) for level in (1, 2, 3, 4)]
    assert_rows(
        rollup_df,
        [
            (0, "all", 3, 2, 2, 1),
            *shared_rows,
            (4, "A01BC", 1, 1, 1, 1),
            (4, "A01BD", 1, 1, 2, 1),
            *unknown_rows,
        ],
    )


def test_surge_requires_five_documents_and_over_25_percent_of_prior_12_month_total(run):
    dates = (
        ["2020-01-31"] * 20
        + ["2021-01-01"] * 5
        + ["2021-02-01"] * 5
        + ["2023-01-01"] * 4
    )
    trend_df = run(
        reports.drug_monthly_trend,
        raw_trials=make_document_rows(
            *((f"aa {n}", date) for n, date in enumerate(dates))
        ),
    )
    assert_rows(
        trend_df,
        [
            ("aa", parse_date("2020-01-01"), 20, 0, 0, 20, True),
            ("aa", parse_date("2021-01-01"), 5, 0, 20, 25, False),
            ("aa", parse_date("2021-02-01"), 5, 5, 5, 30, True),
            ("aa", parse_date("2023-01-01"), 4, 0, 0, 34, False),
        ],
    )


def test_latest_trial_includes_same_day_and_breaks_ties_by_lowest_row_number(run):
    latest_df = run(
        reports.latest_trial_before_publication,
        raw_trials=make_document_rows(
            ("aa 0", None),
            ("aa 1", "2020-01-10"),
            ("aa 2", "2020-01-10"),
            ("aa 3", "2020-03-02"),
        ),
        raw_publications=make_document_rows(
            ("aa 0", "2020-01-09"),
            ("aa 1", "2020-01-10"),
            ("aa 2", "2020-03-01"),
            "aa 3",
        ),
    )
    expected = [(0, None, None), (1, 1, 0), (2, 1, 51), (3, None, None)]
    assert_rows(
        latest_df.select("publication_row_no", "trial_row_no", "gap_days"), expected
    )


def test_follow_up_window_includes_day_365_and_excludes_days_0_and_366(run):
    trial_date = parse_date("2020-06-01")
    offsets = [
        (-366, "v"),
        (-365, "v"),
        (0, "w"),
        (1, "x"),
        (2, None),
        (3, "x"),
        (365, "y"),
        (366, "z"),
    ]
    rows = make_document_rows(
        *(
            (f"aa {days}", str(trial_date + dt.timedelta(days)), journal)
            for days, journal in offsets
        )
    )
    trials = make_document_rows(("aa bb", str(trial_date)), "aa undated")
    counts_df = run(
        reports.trial_follow_up_counts, raw_publications=rows, raw_trials=trials
    )
    assert_rows(
        counts_df, [("aa", 0, trial_date, 1, 4, 2), ("bb", 0, trial_date, 0, 0, 0)]
    )


def test_median_lag_averages_middle_two_values_for_even_count(run):
    lagging_rows = [
        ("aa", "2020-01-01", "y"),
        ("bb", "2020-01-02", "y"),
        ("cc", "2020-01-05", "y"),
    ]
    rows = make_document_rows(
        ("aa bb cc dd", "2020-01-01", "x"),
        *lagging_rows,
        ("dd", "2020-01-12", "y"),
        ("dd!", "2010-01-01"),
    )
    lags_df = run(reports.first_reporting_journals, raw_publications=rows)
    assert_rows(lags_df, [("x", 4, 4, 0.0, 0.0), ("y", 4, 1, 4.0, 2.5)])


def test_coverage_changes_count_only_drugs_in_both_saved_graph_and_raw_input(run):
    changes_df = run(
        reports.journal_coverage_changes,
        saved_nodes=[
            (0, 4, "aa"),
            (1, 4, "bb"),
            (2, 4, "cc"),
            (3, 4, "withdrawn"),
            (4, 3, "x"),
        ],
        saved_links=links((2, 0, 4), (2, 1, 4), (2, 3, 4)),
        raw_publications=make_document_rows(("aa cc dd", None, "x")),
    )
    assert_rows(changes_df, [("x", 1, 1, 1)])


def test_dropped_rows_are_quarantined_with_their_raw_fields(spark, run, tmp_path):
    dropped_df = run(
        quality.dropped_rows,
        f"{tmp_path}/quarantine",
        raw_drugs=drugs("aa", " AA", "NA"),
        raw_publications=make_document_rows(None, "T", " ", "t "),
        raw_trials=make_document_rows(None, "T"),
    )
    assert_rows(
        dropped_df,
        [
            ("drug", 1, "duplicate", 0),
            ("drug", 2, "no_name", None),
            (PUBLICATION, 2, "duplicate", 0),
            (PUBLICATION, 3, "duplicate", 1),
            (TRIAL, 0, "no_title", None),
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine_df.select("reason", "drug", "title"),
        [
            ("duplicate", " AA", None),
            ("no_name", "NA", None),
            ("duplicate", None, " "),
            ("duplicate", None, "t "),
            ("no_title", None, None),
        ],
    )


def test_duplicate_counts_as_within_file_if_any_earlier_occurrence_is_in_same_file(run):
    rows = [
        (0, "1", "T", "01/02/2020", "x", "first"),
        (1, "NA", "t", "02/02/2020", None, "second"),
        (2, "3", "t ", "13/02/2020", " ", "second"),
        (3, "4", None, "31/02/2020", "x", "second"),
    ]
    report_df = run(quality.ingest_quality_report, raw_publications=rows)
    assert_rows(
        report_df,
        [("first", 1, 0, 0, 0, 0, 1, 1, 0, 0), ("second", 3, 1, 1, 2, 1, 0, 1, 1, 1)],
    )


def test_consolidating_duplicates_takes_first_non_null_value_per_field(run):
    rows = [
        (0, None, "T", None, "x"),
        (1, "7", "t", None, "y"),
        (2, "7", "t", "2020-01-02", "X"),
        (3,),
        (4,),
    ]
    merged_df = run(
        quality.consolidate_duplicate_titles,
        raw_publications=rows,
        raw_trials=make_document_rows("t"),
    )
    assert_rows(
        merged_df,
        [(PUBLICATION, "t", 0, 3, "7", parse_date("2020-01-02"), "x", 1, 1, 2)],
    )


def test_journal_name_variants_map_to_canonical_name(run):
    names = [
        "The Eye & Ear",
        "the eye & ear",
        "eye and ear.",
        "eyé and ear",
        "b.",
        "b",
        "!",
        "?",
    ]
    rows = make_document_rows(
        *((f"title {n}", None, name) for n, name in enumerate(names))
    )
    assert_rows(
        run(quality.journal_name_variants, raw_publications=rows),
        [
            ("the eye & ear", 2, "the eye & ear", 2),
            ("eye and ear.", 1, "the eye & ear", 2),
            ("eyé and ear", 1, "eyé and ear", 1),
            ("b.", 1, "b", 2),
            ("b", 1, "b", 2),
            ("!", 1, "!", 1),
            ("?", 1, "?", 1),
        ],
    )


def test_date_is_flagged_only_if_swapping_day_and_month_resolves_fetch_time_conflict(
    run,
):
    fetch_times = [
        dt.datetime(2020, 3, 8, 23, 59),
        dt.datetime(2020, 3, 9),
        dt.datetime(2020, 9, 3),
        None,
    ]
    misread_df = run(
        quality.misread_dates,
        raw_trials=make_document_rows(
            *(("t", "09/03/2020", None, ts) for ts in fetch_times)
        ),
    )
    assert_rows(
        misread_df,
        [
            (
                TRIAL,
                1,
                "09/03/2020",
                parse_date("2020-09-03"),
                parse_date("2020-03-09"),
                parse_date("2020-03-09"),
            )
        ],
    )


def test_reports_journal_mentions_lost_to_deduplication(run):
    rows = make_document_rows(
        *(("aa bb", None, journal) for journal in "xxyzz"), ("bb", None, "y")
    )
    lost_df = run(mentions.journal_mentions_lost_to_dedup, raw_publications=rows)
    assert_rows(
        lost_df, [("aa", "y", 1, False), ("aa", "z", 2, True), ("bb", "z", 2, True)]
    )


def test_mention_spans_include_overlaps_and_use_code_point_offsets(run):
    spans_df = run(
        mentions.mention_spans,
        raw_drugs=drugs("aa", "baa"),
        raw_trials=make_document_rows("😀 aaa baa-aa"),
    )
    expected = [
        ("aa", 3, False, False),
        ("aa", 4, False, False),
        ("baa", 7, True, False),
        ("aa", 8, False, True),
    ]
    assert_rows(spans_df.drop("source", "row_no"), [*expected, ("aa", 11, True, False)])


def test_misspellings_match_at_edit_distance_one_excluding_transpositions_and_short_names(
    run,
):
    rows = make_document_rows(
        "abcdxfg", "abdcefg", "abcdef abcdefgh", "abcdxfg abcdefg", "uvwxyy", "abcdeg"
    )
    misspellings_df = run(
        mentions.misspelled_drug_mentions,
        raw_drugs=drugs("abcdefg", "uvwxyz"),
        raw_trials=rows,
    )
    assert_rows(
        misspellings_df,
        [("abcdefg", TRIAL, 0, "abcdxfg"), ("abcdefg", TRIAL, 5, "abcdeg")],
    )


def test_strict_ranking_merges_name_variants_and_counts_substring_matches_separately(
    run,
):
    rows = make_document_rows(
        ("aa", None, "eye"),
        ("bb", None, "the eye"),
        ("occur", None, "eye"),
        ("add aa", None, "ear"),
    )
    assert_rows(
        run(mentions.strict_journal_ranking, raw_publications=rows),
        [("eye", 2, 1, 1), ("ear", 1, 1, 2)],
    )


def test_title_word_index_records_word_positions(run):
    index_df = run(
        search.title_word_index,
        raw_publications=make_document_rows("É-1 x_é", "?"),
        raw_trials=make_document_rows("é"),
    )
    assert_rows(
        index_df,
        [
            ("é", PUBLICATION, 0, [1, 4], 2),
            ("1", PUBLICATION, 0, [2], 1),
            ("x", PUBLICATION, 0, [3], 1),
            ("é", TRIAL, 0, [1], 2),
        ],
    )


def test_search_ranks_by_bm25_score_and_breaks_ties(run):
    results_df = run(
        search.search_titles,
        ["sleep"],
        raw_publications=make_document_rows(
            "sleepy", "sleep sleep now", "?", "deep sleep"
        ),
        raw_trials=make_document_rows("sleep well"),
    )
    # Four titles contain tokens, with an average length of two, and three contain the query term.
    idf = log(1 + 1.5 / 3.5)
    expected = [
        (1, PUBLICATION, 1, idf * 4.4 / 3.65),
        (2, PUBLICATION, 3, idf),
        (3, TRIAL, 0, idf),
    ]
    assert_rows(results_df.drop("search"), expected)


def test_context_words_require_three_documents_and_exclude_drug_names(run):
    rows = make_document_rows(
        "aa pain aah a gout x",
        "aa pain aah a gout rare",
        "aa pain aah a gout rare y",
        "pain",
    )
    words_df = run(search.drug_context_words, raw_publications=rows)
    assert_rows(words_df, [("aa", "gout", 1, 3, 1.0), ("aa", "pain", 2, 3, 0.75)])


def test_trial_is_reported_by_same_day_or_later_publication_with_80_percent_title_similarity(
    run,
):
    trials = make_document_rows(
        *(
            (title, "2020-01-10")
            for title in ("aa b c d e f g h", "aa i j k l", "aa m n o p")
        )
    )
    publications = make_document_rows(
        ("aa b c d e f g h x y", "2020-01-20"),
        ("aa b c d e f g h x y z", "2020-01-11"),
        ("l k j i aa", "2020-01-10"),
        ("aa m n o p", "2020-01-09"),
    )
    assert_rows(
        run(
            search.trial_reporting_rates,
            raw_trials=trials,
            raw_publications=publications,
        ),
        [("aa", 3, 2, 5.0)],
    )
    matches_df = run(
        search.match_trials_to_publications,
        raw_trials=trials,
        raw_publications=publications,
    )
    assert_rows(matches_df, [(0, 0, 0.8), (1, 2, 1.0), (2, 3, 1.0)])


def test_lift_counts_only_documents_with_a_drug(run):
    rows = make_document_rows("aa bb", "aa", "cc", "none")
    pairs_df = run(
        affinity.drug_co_mentions,
        raw_publications=rows,
        raw_trials=make_document_rows("bb aa"),
    )
    assert_rows(pairs_df, [("aa", "bb", 2, 1, 4 / 3)])


def test_frequent_itemsets_require_minimum_support_of_five_documents(run):
    rows = make_document_rows(*(f"aa bb cc {n}" for n in range(4)), "aa bb", "dd")
    assert_rows(
        run(affinity.frequent_drug_sets, raw_publications=rows),
        [(["aa", "bb"], 2, 5, 5 / 6)],
    )


def test_related_drugs_are_based_on_shared_journals_not_documents(run):
    rows = make_document_rows(
        ("aa", None, "x"),
        ("cc", None, "x"),
        ("aa bb cc", None, "y"),
        ("bb", None, "z"),
        "aa dd",
    )
    assert_rows(
        run(affinity.related_drugs_by_journal, raw_publications=rows),
        [
            ("aa", "cc", 1, 2, 1.0),
            ("aa", "bb", 2, 1, 1 / 3),
            ("bb", "aa", 1, 1, 1 / 3),
            ("bb", "cc", 2, 1, 1 / 3),
            ("cc", "aa", 1, 2, 1.0),
            ("cc", "bb", 2, 1, 1 / 3),
        ],
    )


def test_indirect_pairs_exclude_drugs_co_mentioned_in_any_document(run):
    cycle_titles = [
        f"{pair} {n}" for pair in ("aa bb", "bb cc", "cc dd", "dd aa") for n in (1, 2)
    ]
    pairs_df = run(
        affinity.indirect_drug_pairs,
        raw_publications=make_document_rows(*cycle_titles, "bb dd"),
    )
    assert_rows(pairs_df, [("aa", "cc", 1, 2, "bb"), ("cc", "aa", 1, 2, "bb")])


def test_similar_journals_has_inclusive_jaccard_threshold_and_requires_five_drugs(run):
    drugs_by_journal = {
        100: range(6),
        101: range(3, 10),
        102: [0, 1, 2, *range(10, 15)],
        103: range(4),
    }
    similar_df = run(
        affinity.similar_journals,
        saved_nodes=[(drug, 4) for drug in range(15)]
        + [(journal, 3) for journal in drugs_by_journal],
        saved_links=links(
            *(
                (2, drug, journal)
                for journal, drug_ids in drugs_by_journal.items()
                for drug in drug_ids
            )
        ),
    )
    assert_rows(similar_df, [(100, 101, 3, 10, 0.3)])


def test_triangle_count_ignores_shared_journals(run):
    link_rows = links(
        (2, 0, 5),
        (2, 1, 5),
        (2, 2, 5),
        (2, 0, 6),
        (2, 3, 6),
        (2, 1, 7),
        (2, 3, 7),
        (2, 4, 7),
    )
    nodes = [*((drug, 4) for drug in range(5)), (5, 1), (6, 2), (7, 3)]
    triangles_df = run(
        connectivity.drug_triangles, saved_nodes=nodes, saved_links=link_rows
    )
    assert_rows(
        triangles_df,
        [
            (0, 3, 1, 1 / 3),
            (1, 2, 1, 1.0),
            (2, 2, 1, 1.0),
            (3, 1, 0, 0.0),
            (4, 0, 0, 0.0),
        ],
    )


EARLY = parse_date("2015-01-01")
LATE = parse_date("2016-01-01")

# Two drugs, a journal, a publication and a trial. Links with link_no >= 4 are invalid.
SMALL_GRAPH = {
    "saved_nodes": [
        (0, 4, "alphanol"),
        (1, 4, "betanol"),
        (2, 3, "x"),
        (3, 1, None, None, "alphanol or betanol", EARLY),
        (4, 2, None, None, "neither", LATE),
    ],
    "saved_links": links(
        (1, 2, 3, LATE),
        (2, 0, 4, None),
        (2, 0, 3, EARLY),
        (2, 0, 2, LATE),
        (2, 0, 3, LATE),
        (2, 3, 0),
        (1, 2, 2),
        (2, 0, 9),
        (7, 0, 9),
    ),
}


def test_validate_links_reports_first_violation_per_link(run):
    expected = [
        (4, "repeated", 2),
        (5, "bad_node_a", None),
        (6, "bad_node_b", None),
        (7, "missing_node", None),
    ]
    assert_rows(
        run(graph.validate_links, **SMALL_GRAPH), [*expected, (8, "unknown_type", None)]
    )


def test_audit_finds_missing_unsupported_and_misdated_mentions(run):
    assert_rows(
        run(graph.audit_saved_mentions, **SMALL_GRAPH),
        [
            (0, 4, "unsupported", None, None),
            (0, 2, "wrong_date", EARLY, LATE),
            (1, 3, "missing", EARLY, None),
            (1, 2, "missing", EARLY, None),
        ],
    )


def test_repair_keeps_published_links_and_recomputes_mentions(run):
    repaired_df = run(graph.repair_saved_graph, **SMALL_GRAPH).select(
        "link_no", "id", "date"
    )
    assert_rows(
        repaired_df,
        [
            (n, link_id, EARLY)
            for n, link_id in enumerate(["2_3", "0_3", "1_3", "0_2", "1_2"])
        ],
    )


def test_validate_nodes_reports_all_violations_per_node(run):
    nodes = [
        (0, 4, "", ""),
        (1, 4, "Aa\u00a0", None, "title"),
        (2, 3, "x"),
        (3, 4, "x", "A01"),
        (4, 3, "x", "A01"),
        (5, 1, "x"),
        (6, 1),
        (7, 2, None, None, "t"),
        (8, 2, None, None, "t"),
        (9, 2, None, None, "t"),
        (10, 9, "x"),
        (11, 3, None, None, None, EARLY),
        (12, 1, None, None, "t"),
        (13, 3, "X "),
        (14, 9, "x"),
    ]
    assert_rows(
        run(graph.validate_nodes, saved_nodes=nodes).drop("type"),
        [
            (1, "no_atccode", None),
            (1, "foreign_field", None),
            (1, "unclean_name", None),
            (4, "foreign_field", None),
            (4, "repeated", 2),
            (5, "no_title", None),
            (5, "foreign_field", None),
            (6, "no_title", None),
            (8, "repeated", 7),
            (9, "repeated", 7),
            (10, "unknown_type", None),
            (11, "no_name", None),
            (11, "foreign_field", None),
            (14, "unknown_type", None),
        ],
    )
