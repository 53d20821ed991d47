"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from sampletrail.audits.identities import creator_name_suggestions
from sampletrail.models import sql as model_sql
from sampletrail.operators.as_of import STATES_PER_BIN, AsOfIndex
from sampletrail.operators.checks import null_rows, repeated_keys
from sampletrail.operators.classify import KeywordRule, classify, explode_matching_rules
from sampletrail.operators.components import connected_components
from sampletrail.operators.intervals import OPEN_END_DATE, add_end_dates, count_overlaps
from sampletrail.operators.profile import profile_distribution
from sampletrail.operators.sequences import add_row_number_and_lag
from sampletrail.operators.similar import find_fuzzy_matches
from tests.support import collect_multiset, create_df, run_sql


def nth_day(number):
    return None if number is None else date(1969, 10, 1) + timedelta(number)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_intervals_end_before_next_event_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    events = [
        (
            rng.choice(["hot", "hot", "b", None]),
            nth_day(rng.choice([None, *range(0, 60, 3)])),
            rng.randrange(3),
        )
        for _ in range(300)
    ]
    events_by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: (event[1] or date.max, event[2])):
        events_by_key[event[0]].append(event)
    expected = Counter(
        (
            *event,
            (
                next_event[1] - timedelta(1)
                if next_event and next_event[1]
                else OPEN_END_DATE
            ),
        )
        for key_events in events_by_key.values()
        for event, next_event in zip(key_events, [*key_events[1:], None])
    )
    df = create_df(spark, "key string, start date, tie int", events).repartition(
        partitions
    )
    assert (
        collect_multiset(add_end_dates(df, ["key"], "start", ["tie"], "until"))
        == expected
    )


def test_count_overlaps_matches_pairwise_comparison(spark):
    rng = random.Random(2)
    starts = [rng.randrange(25) for _ in range(120)]
    intervals = [
        (rng.randrange(3), nth_day(start), nth_day(start + rng.randrange(-2, 6)))
        for start in starts
    ]
    expected = {}
    for key in range(3):
        group = [interval for interval in intervals if interval[0] == key]
        overlap_count = sum(
            max(a[1], b[1]) <= min(a[2], b[2]) for a, b in combinations(group, 2)
        )
        expected[key, len(group), overlap_count] = 1
    df = create_df(spark, "key int, start date, until date", intervals)
    assert collect_multiset(count_overlaps(df, ["key"], "start", "until")) == expected


@pytest.mark.parametrize("limit", ["1000000", "-1"], ids=["broadcast", "shuffled"])
def test_as_of_join_finds_latest_state_for_short_and_long_histories(
    spark, configure, limit
):
    configure(
        {
            "spark.sampletrail.broadcastLimitBytes": limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(3)
    histories = {
        "short": [10, 11, 200],
        "opened": [None, 50],
        "crowded": [-3000, *rng.sample(range(300), 3 * STATES_PER_BIN), 9000],
        "crowded and opened": [None, *range(100, 100 + 2 * STATES_PER_BIN)],
    }
    states = [
        (key, nth_day(n), f"{key} {n}") for key, days in histories.items() for n in days
    ]
    probes = [
        (key, n)
        for key in [*histories, "unknown", None]
        for n in [None, -5000, 5, 5, 20000, *range(-5, 320)]
    ]

    def get_state_as_of(key, n):
        prior_starts = [
            m for m in histories.get(key, []) if m is None or (n is not None and m <= n)
        ]
        return (
            f"{key} {max(prior_starts, key=lambda m: -1e9 if m is None else m)}"
            if prior_starts
            else None
        )

    index = AsOfIndex(
        create_df(spark, "key string, since date, state string", states),
        ["key"],
        "since",
    )
    probes_df = create_df(
        spark, "key string, seen date", [(key, nth_day(n)) for key, n in probes]
    )
    assert collect_multiset(index.join(probes_df, "seen", ["state"])) == Counter(
        (k, nth_day(n), get_state_as_of(k, n)) for k, n in probes
    )


def test_outlier_years_do_not_inflate_as_of_index(spark):
    days = [date(205, 3, 1), *map(nth_day, range(2000)), date(9025, 3, 1)]
    states_df = create_df(
        spark,
        "key int, since date",
        [(key, since) for key in range(3) for since in days],
    )
    index = AsOfIndex(states_df, ["key"], "since")
    assert index.entries.count() == states_df.count()
    expected = {
        date(204, 1, 1): None,
        date(1500, 1, 1): days[0],
        date(5000, 1, 1): days[-2],
        date.max: days[-1],
    }
    expected |= {since: since for since in days}
    probes_df = create_df(spark, "key int, seen date", [(1, seen) for seen in expected])
    assert collect_multiset(
        index.join(probes_df, "seen"), "seen", "since"
    ) == dict.fromkeys(expected.items(), 1)


RULES = [
    KeywordRule(1, "kẽm", "viên", "pill"),
    KeywordRule(2, "kẽm", None, "zinc"),
    KeywordRule(3, "a_%", None, "it's literal"),
]
EXPECTED_LABELS = {
    "VIÊN KẼM": "pill",
    "kẽm": "zinc",
    "kem": None,
    "xa_%x": "it's literal",
    "abc": None,
    None: None,
}


@pytest.mark.parametrize(("before", "between"), [(0, 0), (0, 6000), (6000, 0)])
def test_classify_uses_first_matching_rule_regardless_of_rule_count(
    spark, before, between
):
    filler_rules = [
        KeywordRule(0, f'never "{n}" \\', None, "idle") for n in range(6000)
    ]
    rules = [*filler_rules[:before], RULES[0], *filler_rules[:between], *RULES[1:]]
    titles_df = create_df(
        spark, "title string", [(title,) for title in EXPECTED_LABELS] * 2
    )
    assert collect_multiset(
        classify(titles_df, "title", rules, "product")
    ) == dict.fromkeys(EXPECTED_LABELS.items(), 2)


def test_explode_matching_rules_returns_all_matches(spark):
    titles_df = create_df(spark, "title string", [("viên kẽm",), ("none",), (None,)])
    assert collect_multiset(explode_matching_rules(titles_df, "title", RULES)) == {
        ("viên kẽm", 1, True): 1,
        ("viên kẽm", 2, False): 1,
    }


def test_empty_rule_list_assigns_no_labels(spark):
    titles_df = create_df(spark, "title string", [("kẽm",)])
    assert collect_multiset(classify(titles_df, "title", [], "product")) == {
        ("kẽm", None): 1
    }
    assert explode_matching_rules(titles_df, "title", []).isEmpty()


def test_row_numbers_continue_across_range_partitions_of_skewed_group(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    group_sizes = {"a": 1, "hot": 200, "z": 30}
    rows = [(key, 10 * n) for key, size in group_sizes.items() for n in range(size)]
    random.Random(4).shuffle(rows)
    numbered_df = add_row_number_and_lag(
        create_df(spark, "key string, at int", rows), ["key"], ["at"], ["at"]
    )
    expected = Counter(
        (key, at, at // 10 + 1, at - 10 if at else None) for key, at in rows
    )
    assert (
        collect_multiset(numbered_df, "key", "at", "place", "previous.at") == expected
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = range(400)
    star = range(1000, 1200)
    ring = range(2000, 2005)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[77]) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    edges += [(1, 0), (0, 1), (5000, 5000), (None, 3)]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(sorted(nodes) for nodes in nodes_by_component.values()) == [
        list(chain),
        list(star),
        list(ring),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(create_df(spark, "a int, b int", [(1, 1)])).isEmpty()


def test_fuzzy_join_finds_all_pairs_at_any_string_length(spark):
    rng = random.Random(5)
    alphabet = "abẹ🔥"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [
                    0,
                    len(text),
                    rng.randrange(len(text) + 1),
                    rng.randrange(len(text) + 1),
                ]
            )
            text = (
                text[:pos]
                + rng.choice(["", "", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_names = [
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 2, 5, 12, *range(29, 38), 61, 150]
    ]
    probes = {add_typos(name) for name in base_names for _ in range(25)}
    candidates = {
        *base_names,
        *(add_typos(name) for name in base_names for _ in range(3)),
    }
    pairs = (
        (a, b, edit_distance(a, b))
        for a in probes
        for b in candidates
        if abs(len(a) - len(b)) <= 2
    )

    def create_names_df(names):
        return create_df(spark, "name string", [(name,) for name in [*names, None]])

    assert collect_multiset(
        find_fuzzy_matches(create_names_df(probes), create_names_df(candidates))
    ) == Counter(p for p in pairs if p[2] <= 2)


def test_handle_suggestions_have_minimum_edit_distance(spark, built):
    def fetch_rows(query):
        return run_sql(built.exports, query).to_pylist()

    known_handles = {
        row["creator_name_key"] for row in fetch_rows(model_sql.CREATOR_NAME_MAP)
    }
    creator_id_by_handle = {
        row["creator_name_key"]: row["creator_id"]
        for row in fetch_rows(model_sql.CREATOR_NAME_RESOLVE)
    }
    expected = Counter()
    for handle, shipment_count in Counter(
        row["koc_kol"].lower() for row in fetch_rows(model_sql.STAGE_SHIPMENTS)
    ).items():
        if handle and handle not in known_handles:
            distances = {
                name: edit_distance(handle, name) for name in creator_id_by_handle
            }
            min_distance = min(distances.values())
            nearest = sorted(
                name for name, distance in distances.items() if distance == min_distance
            )
            suggestion = (
                (
                    min_distance,
                    len(nearest),
                    nearest[0],
                    creator_id_by_handle[nearest[0]],
                )
                if min_distance <= 2
                else (None, 0, None, None)
            )
            expected[handle, shipment_count, *suggestion] += 1
    assert any(row[2] for row in expected)
    assert (
        collect_multiset(creator_name_suggestions(spark, built.warehouse)) == expected
    )


def test_constraint_checks_return_violations(spark):
    df = create_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (None, 1), (None, 1)]
    )
    assert null_rows(df, "a").count() == 2
    assert collect_multiset(repeated_keys(df, "a")) == {(1, 3): 1}
    assert collect_multiset(repeated_keys(df, "a", "b")) == {(1, 1, 2): 1}


def test_profile_of_empty_table_includes_totals(spark):
    profile_df = profile_distribution(
        create_df(spark, "kind string, sign int, note string", []),
        ["kind"],
        ["sign"],
        ["note"],
    )
    assert collect_multiset(profile_df) == {
        ("total", None, None, 0, 1): 1,
        ("non_null", "note", None, 0, 1): 1,
    }
