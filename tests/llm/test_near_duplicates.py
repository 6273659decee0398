"""Near duplicates against a brute-force comparison of all pairs."""

import random

from stratum.llm.near_duplicates import component_report, connected_components, drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, kept int"


def shingles(text, k):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = lower.encode().split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def brute(docs, k):
    sets = {i: shingles(t, k) for i, t in docs}
    lowest = {i: i for i in sets}

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                a_root, b_root = root(a), root(b)
                lowest[max(a_root, b_root)] = min(a_root, b_root)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up(seed=3):
    """Chains of slowly changing texts, groups that share half of their words, copies and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefghé") for _ in range(r.randint(2, 7)))
    texts = []
    for _ in range(6):
        text = [word() for _ in range(r.randint(40, 200))]
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(max(1, len(text) // 50)):
                text[r.randrange(len(text))] = word()
    shared = [word() for _ in range(80)]
    texts += [" ".join(shared + [word() for _ in range(60)]) for _ in range(60)]
    texts += ["", None, " \n ", "one", "One", "one two", "one  two\n", "a b c d", "a b c d e", " ", texts[0].upper(), texts[0], "x " * 60_000]
    r.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    docs = made_up()
    df = spark.createDataFrame([(*d, 7) for d in docs], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in component_report(df).collect()}
    assert got == brute(docs, 4)


def test_tables_match_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in component_report(docs).collect()}
    assert got == brute([(r.doc_id, r.text) for r in docs.collect()], 4)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", 0), (2, "a b c d e f", 0), (2, "a b c d e f", 0), (3, None, 0), (None, "a b c d e f", 0), (None, None, 0), (4, "", 0)]
    df = spark.createDataFrame(rows, DOCS)
    kept = drop_near_duplicates(df)
    assert kept.schema == df.schema
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 4, None, None]
    assert drop_near_duplicates(df.limit(0)).collect() == near_duplicates(df.limit(0)).collect() == []


def test_texts_that_share_an_id_stay_apart(spark):
    words = [f"w{i}" for i in range(80)]
    copied, near, alone = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    df = spark.createDataFrame([(1, copied, 0), (5, near, 0), (5, alone, 0), (7, alone + " more", 0), (8, alone.upper(), 0)], DOCS)
    assert sorted((r.doc_id, r.text) for r in drop_near_duplicates(df).collect()) == [(1, copied), (5, alone)]


def test_repeated_near_copies_and_shared_ids(spark):
    words = [f"w{i}" for i in range(80)]
    near = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in (0, 79, 40)]
    rows = [(5, near[0], 0)] * 300 + [(5, near[1], 0)] * 300 + [(9, near[2], 0), (9, "alone " + " ".join(words[::-1]), 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _text int")
    report = component_report(df).groupBy("doc_id", "component_id", "kept").count().collect()
    assert {tuple(r) for r in report} == {(5, 5, True, 600), (9, 5, False, 1), (9, 9, True, 1)}
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [5, 9]


def test_large_bucket_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr("stratum.llm.near_duplicates.BLOCK", 7)
    monkeypatch.setattr("stratum.llm.near_duplicates.CENTRES", 1)
    r = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(f"x{r.random()}" if r.random() < 0.02 else word for word in base) for _ in range(150)]
    docs = list(enumerate(texts))
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in component_report(spark.createDataFrame([(*d, 0) for d in docs], DOCS)).collect()}
    assert got == brute(docs, 4)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200}
