"""Verdicts of the quality rules against a plain re-statement, and families of versions."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from quarry.llm import line_quality

DOCS = "doc_id long, text string, source string, _of int, _removed string, document int, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x", 2, len(t or "")) for i, t, s in rows], DOCS).repartition(3)


def line(n_words, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10_000)}" for _ in range(n_words))


def brute_force(rows, rules=line_quality.QualityRules()):
    """Documents kept, and the words that each of them loses."""
    split = [[ln.lower().split() for ln in (t or "").split("\n") if ln.split()] for _, t, _ in rows]
    carriers, first = defaultdict(set), {}
    for (i, _, host), lines in zip(rows, split):
        for ln in lines:
            carriers[host, tuple(ln)].add(str(lines))
            first[host, tuple(ln)] = min(i, first.get((host, tuple(ln)), i))
    kept = {}
    for (i, _, host), lines in zip(rows, split):
        common = [ln for ln in lines if len(carriers[host, tuple(ln)]) > rules.most_documents_per_line]
        words, gone = sum(map(len, lines)), sum(map(len, common))
        if words - gone < rules.least_kept_share * words:
            own = sum(len(ln) for ln in common if first[host, tuple(ln)] == i)
            if 2 * own <= gone:
                continue
            gone = 0
        if words >= rules.least_words:
            kept[i] = gone
    return kept


@pytest.mark.parametrize("versions", [10, 12, 200])
def test_one_version_of_a_text_survives(spark, versions):
    notice = line(12, "notice")
    family = [line(15, k) for k in range(9)]
    rows = [(1000 - i, "\n".join([*family[:4], line(8, f"own {i}"), *family[4:]]), "site") for i in range(versions)]
    rows += [(2000 + i, f"{line(80, f'other {i}')}\n{notice}", "site") for i in range(30)]
    docs = documents(spark, rows)
    kept = {r.doc_id: r.text for r in line_quality.clean_documents(docs).collect()}
    of_family = {i for i in kept if i <= 1000}
    assert of_family == ({1001 - versions} if versions > 10 else {r[0] for r in rows[:versions]})
    assert all(kept[i] == t for i, t, _ in rows if i in of_family)
    assert all(notice not in kept[2000 + i] and line(80, f"other {i}") in kept[2000 + i] for i in range(30))
    left = corpus_pipeline.remove_near_duplicates(spark, line_quality.clean_documents(docs), "")
    assert left.where("doc_id <= 1000").count() == 1


def test_verdicts_equal_brute_force(spark):
    draw = random.Random(8)
    shared = [line(draw.randint(1, 25), k) for k in range(30)]
    rows = []
    for i in range(400):
        parts = draw.sample(shared, draw.randint(0, 6)) + [line(draw.randint(0, 60), f"{i} {k}") for k in range(2)]
        draw.shuffle(parts)
        rows.append((i, "\n".join(p.upper() if draw.random() < 0.1 else p for p in parts), draw.choice("ab")))
    rows += [(500 + i, rows[3][1], "a") for i in range(40)] + [(600, None, "a"), (601, "", None)]
    got = {r.doc_id: r.removed_words for r in line_quality.judge_documents(documents(spark, rows)).collect() if r.kept}
    assert got == brute_force(rows)
