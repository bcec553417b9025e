"""Tests for referee entity resolution. All names and the mojibake spelling are synthetic."""

from collections import defaultdict
from random import Random

from tests.support import create_df
from touchline.quality import queries
from touchline.quality.referees import resolve_identities


def collect_identity_groups(spark, names):
    matches = create_df(spark, "referee string", [(name,) for name in names])
    return {row.referee: row for row in resolve_identities(matches).collect()}


def group_names_by_identity(rows):
    groups = defaultdict(set)
    for name, row in rows.items():
        groups[row.referee_key].add(name)
    return sorted(map(sorted, groups.values()))


def test_short_full_and_accented_names_resolve_to_one_identity(spark):
    ana_variants = [
        "Ana Solé",
        "Ana Sole",
        " ANA  SOLÉ\t",
        "Ana SolÃ©",
        "Ana María Solé Ruiz",
        "Ana Solé (Westia)",
        'Ana Solé, "assisted by" Bo Lund, ' + "Cy Fell, " * 500,
    ]
    other_groups = [
        ["Ana Solér"],
        ["Bo Lund", "Bo Lund; retired hurt"],
        ["Solé"],
        ["Solé, Eva"],
    ]
    rows = collect_identity_groups(
        spark,
        [*ana_variants, "Ana Solé", "Ana Solé", *sum(other_groups, []), None, "", " "],
    )
    assert group_names_by_identity(rows) == sorted(
        [sorted(ana_variants), *other_groups]
    )
    assert {
        (rows[name].display_name, rows[name].group_matches) for name in ana_variants
    } == {("Ana Solé", 9)}
    assert rows["Ana Sole"].evidence == "short_form" and rows["Ana Sole"].needs_review
    assert rows["Bo Lund"].evidence == "name_key" and not rows["Bo Lund"].needs_review


def test_ambiguous_short_name_is_not_merged(spark):
    names = ["Bo Erik Lund", "Bo Lund", "Bo Olaf Lund"]
    rows = collect_identity_groups(spark, names)
    assert group_names_by_identity(rows) == [[name] for name in names]
    assert (rows["Bo Lund"].evidence, rows["Bo Lund"].candidates) == ("ambiguous", 2)


def test_initials_and_omitted_middle_names_resolve_to_full_name(spark):
    ana_variants = ["A. Sole", "Ana M. Sole", "Ana Maria Sole"]
    bo_variants = ["Bo Erik Lund Paz", "Bo Lund", "Bo Lund Paz"]
    rows = collect_identity_groups(spark, ana_variants + bo_variants)
    assert group_names_by_identity(rows) == [ana_variants, bo_variants]
    assert {name for name in rows if not rows[name].needs_review} == {
        ana_variants[2],
        bo_variants[0],
    }


def test_text_after_comma_is_parsed_as_given_name_or_flagged_as_note(spark):
    name_with_note = "Piet Van Dyk, assisted by Bo Lund"
    rows = collect_identity_groups(
        spark, ["Van Dyk, Jan", "Van Dyk, Piet", "Jan Van Dyk", name_with_note]
    )
    assert group_names_by_identity(rows) == [
        ["Jan Van Dyk", "Van Dyk, Jan"],
        [name_with_note, "Van Dyk, Piet"],
    ]
    assert (
        rows[name_with_note].evidence == "note_cut"
        and rows[name_with_note].needs_review
    )


def test_generated_name_variants_resolve_to_expected_identities(spark):
    rng = Random(4)
    expected_groups = []
    for i in range(300):
        given_name = rng.choice(["José", "Bo", "Åke"])
        surname = f"Ré{i}"
        variants = [
            f"{given_name} {surname}",
            f"{given_name} Re{i}".upper(),
            f"{given_name} Luis {surname} Paz",
        ]
        expected_groups.append(sorted(rng.sample(variants, rng.randint(1, 3))))
    names = [name for group in expected_groups for name in group * rng.randint(1, 4)]
    assert group_names_by_identity(collect_identity_groups(spark, names)) == sorted(
        expected_groups
    )


def test_every_refereed_match_is_counted_once(spark, sample_dir):
    matches = spark.read.parquet(f"{sample_dir}/match_results.parquet")
    refereed_count = matches.filter("trim(referee) != ''").count()
    variants = queries.referee_identity_groups(spark, sample_dir).collect()
    referees = queries.referee_discipline(spark, sample_dir).collect()
    assert (
        sum(row.matches for row in variants)
        == sum(row.matches for row in referees)
        == refereed_count
    )
    assert len(referees) == len({row.referee_key for row in variants}) < len(variants)
