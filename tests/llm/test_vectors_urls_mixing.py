import numpy as np

from quarry.llm import mixing, neighbours, urls


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(600, 8)).astype(float)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        hits += len(set(np.lexsort((np.arange(600), -score))[:5]) & set(got[query]))
    assert hits >= 0.9 * 60 and len(got) == 12
    assert got[0] == [100, 101, 102, 103, 104] and got[100] == [0, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_multiples_of_one_vector_tie(spark):
    one = np.random.default_rng(1).normal(size=8).astype(np.float32).astype(float)
    rows = [(i, ((i + 1) * one).tolist()) for i in range(40)] + [(50, (one * 1e-200).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 50)")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, i, i) for i in range(1, 6)] + [(50, i + 1, i) for i in range(5)]


def test_url_rules_and_parts(spark):
    rows = {1: "https://A.example.ORG/es/x?y#z", 2: "http://example.org/en/12", 3: "http://x.com/fr/", 4: "http://x.com/de/1",
            5: "http://xorg/", 6: None, 7: "no scheme", 8: "http://org", 9: "http://b.org/a://c"}
    pages = spark.createDataFrame(list(rows.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(pages).collect()}
    assert got == {1: ("a.example.org", "/es/x", "example.org/es/"), 2: ("example.org", "/en/12", "example.org/en/1"),
                   3: ("x.com", "/fr/", "com/fr/"), 4: ("x.com", "/de/1", "com/de/"), 5: ("xorg", "/", None),
                   6: ("", "", None), 7: ("", "", None), 8: ("org", "", None), 9: ("b.org", "/a://c", "org/")}


def test_url_model_follows_the_rules_it_learned_from(spark):
    rows = [(i, f"http://good{i}.org/en/{i}") for i in range(60)] + [(i, f"http://bad.com/de/spam{i}") for i in range(100, 160)]
    rows += [(200, "http://bad.net/de/spam7"), (201, "http://good7.net/en/7")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages).where("rule is null").collect()}
    assert got == {200: "block", 201: "allow"}


def test_slots_stay_within_one_block_of_the_weights():
    quotas = mixing.period_quotas({"a": 0.5, "b": 0.3, "c": 0.15, **{f"s{i}": 0.005 for i in range(10)}})
    count = dict.fromkeys(quotas, 0)
    period = sum(quotas.values())
    for name, block, slot in mixing.fair_slots(quotas):
        assert block == count[name]
        count[name] += 1
        assert all(abs(count[s] - (slot + 1) * quotas[s] / period) < 1 for s in quotas)
    assert count == quotas


def test_mixture_keeps_every_document(spark):
    rows = [(i, "x" * 50, "big" if i % 3 else None, 1) for i in range(300)] + [(400, None, "small", 1), (401, "", "small", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    got = mixing.mix_sources(docs, {"big": 1, None: 3}, block_bytes=100).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    first = [r.source for r in got if r.slot < 60]
    assert abs(first.count(None) / len(first) - 0.75) < 0.05  # "small" has no text and runs out at once
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_model_does_not_judge_by_the_last_part_of_the_host(spark):
    rows = [(i, f"http://site{i % 9}.org/en/{i}") for i in range(300)] + [(i, f"http://site{i % 9}.com/de/{i}") for i in range(300, 400)]
    rows += [(1000 + i, f"http://site{i % 9}.{end}/{lang}/{i}") for i, (end, lang) in enumerate(
        [("com", "en"), ("net", "en"), ("net", "de")] * 20)]
    pages = spark.createDataFrame(rows + [(2000, None), (2001, "")], "page_id long, url string")
    got = urls.judge_urls(pages).where("rule is null").collect()
    assert len(got) == 62
    for row in got:
        assert row.verdict == ("block" if row.path.startswith("/de/") else "allow")
    assert urls.judge_urls(pages.limit(0)).count() == 0
