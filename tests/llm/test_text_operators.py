"""The text operators against brute-force versions, on small rows made up for the tests."""

import random

import pytest

DOCS = "doc_id long, text string, id string, n long"  # "id" and "n" clash with names that operators use themselves


def made_up(count=60, seed=3):
    """Invented documents with copies, near copies, repeated passages, nulls, empty and long texts."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(400)}" for _ in range(300)]
    texts = [None, "", " \n ", "one two", "é ß 中文 🎉", "A a A a " * 60, " ".join(words * 20)]
    while len(texts) < count:
        text = [draw.choice(words) for _ in range(draw.randrange(5, 80))]
        texts.append(" ".join(text))
        if draw.random() < 0.4:
            text[draw.randrange(len(text))] = "changed"
            texts.append(" ".join(text).upper() if draw.random() < 0.2 else " ".join(text))
        if draw.random() < 0.2:
            texts.append(texts[-1])
    return [(i * 7, t, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_jaccard_components(docs, empty):
    from cohortframe.llm.ngram_join import jaccard_components

    sets = {}
    for i, text, *_ in made_up():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # as many rounds as the longest chain could need
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {tuple(r) for r in jaccard_components(docs).collect()} == {(i, len(sets[i]), root[i]) for i in sets}
    assert jaccard_components(empty).collect() == []


def test_repeated_bytes(docs, empty):
    from cohortframe.llm.substring_dedup import without_repeats

    seen, expected = set(), {}
    for i, text, *_ in made_up():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()} == expected
    assert without_repeats(empty).collect() == []


def test_unrelated_texts_leave_little_on_disk(spark, tmp_path, monkeypatch):
    """Random words, made up for the test: nothing is repeated, so next to nothing needs to be written."""
    from cohortframe.llm import inputs
    from cohortframe.llm.substring_dedup import without_repeats

    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(400)}" for _ in range(1000)) for _ in range(200)]
    monkeypatch.setattr(inputs, "run_folder", lambda spark, name: f"{tmp_path}/{name}")
    found = without_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted(bytes(r.kept).decode() for r in found) == sorted(texts)
    assert 5 * sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))


def test_benchmark_windows(spark, docs, empty):
    from cohortframe.llm.decontamination import contamination

    text = made_up()[10][1].split()
    items = spark.createDataFrame([(1, " ".join(text[:14])), (2, "one, TWO!"), (3, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (found[21].n_hit, found[21].items, found[21].contaminated) == (2, ["2"], True)
    assert found[70].n_hit >= min(len(text), 13) and "1" in found[70].items
    assert (found[0].n_words, found[0].n_hit, found[0].contaminated) == (0, 0, False)
    assert len(found) == docs.count() and contamination(empty, items).collect() == []


def test_benchmark_passages_with_a_changed_word(spark):
    from cohortframe.llm.decontamination import near_passages

    item = [f"b{k}" for k in range(13)]  # made up, like the passages below
    passages = {1: item, 2: item[:6] + ["new"] + item[6:], 3: item[:6] + item[7:], 4: item[:6] + ["new"] + item[7:], 5: item[:4] + ["new", "new"] + item[6:], 6: item[::-1]}
    docs = spark.createDataFrame([(i, " ".join(["x", "y", *words, "z"]), "x", 1) for i, words in passages.items()], DOCS)
    found = near_passages(docs, spark.createDataFrame([(1, " ".join(item)), (2, "b3 b1")], "item_id long, text string")).collect()
    best = {i: min((r.edits, r.start, r.length) for r in found if r.doc_id == i) for i in {r.doc_id for r in found}}
    assert best == {1: (0, 2, 13), 2: (1, 2, 14), 3: (1, 2, 12), 4: (1, 2, 13)} and {r.item for r in found} == {"1"}


def test_byte_pair_round_trip_and_token_files(spark, docs, empty):
    import tiktoken

    from cohortframe.llm import byte_bpe
    from cohortframe.llm.inputs import tokenizer_file
    from cohortframe.llm.token_files import read_token_files, write_token_files
    from cohortframe.session import run_folder

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: r for r, t in byte_bpe.codec(ranks).tokens.items()}, special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    for i, text, *_ in made_up():
        assert rows[i].token_ids == own.encode_ordinary(text or "") and bytes(rows[i].decoded) == (text or "").encode()
    assert byte_bpe.encode(empty, ranks).collect() == []
    folder, start = run_folder(spark, "token_file_test"), 0
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    for row in read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = [int.from_bytes(row.token_ids[k : k + 4], "little") for k in range(0, len(row.token_ids), 4)]
        assert (row.start, ids) == (start, [*rows[row.doc_id].token_ids, 0])
        start += len(ids)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    from pyspark.sql import functions as F

    from cohortframe.llm.sharding import balanced_shards

    nodes = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, F.floor(F.col("id") / 30)).alias("link"))
    rows = balanced_shards(nodes, 7).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(own == list(range(len(own))) for own in slots) and {len(own) for own in slots} == {142, 143}
    cut = sum(len({r.shard for r in rows if r.link == k}) > 1 for k in range(34))
    assert cut <= 6
    assert balanced_shards(nodes.limit(0), 7).collect() == []


def test_tokens_that_do_not_give_the_text_fail(spark, tmp_path, monkeypatch):
    """With a vocabulary damaged for the test: "a" and "b" share an id."""
    import base64

    from cohortframe.llm.byte_bpe import tokenized

    lines = [b"%s %d" % (base64.b64encode(bytes([b])), 97 if b == 98 else b) for b in range(256)]
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(1, "c é", "x", 1), (2, None, "x", 1), (3, "", "x", 1)]
    assert [r.n_tokens for r in tokenized(spark, spark.createDataFrame(rows, DOCS), "").orderBy("doc_id").collect()] == [4, 0, 0]
    with pytest.raises(Exception, match="do not decode"):
        tokenized(spark, spark.createDataFrame([(1, "a", "x", 1)], DOCS), "").collect()


def shards_of_groups(spark, groups, shards):
    """In how many shards each of ``groups`` (sizes; 1 is an unlinked row) ends up; all shards must be even."""
    from cohortframe.llm.sharding import balanced_shards

    links = [None if n == 1 else g for g, n in enumerate(groups) for _ in range(n)]
    rows = balanced_shards(spark.createDataFrame([*enumerate(links)], "id long, link long"), shards).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(shards)}
    assert sorted(r.id for r in rows) == [*range(len(links))] and all(own == [*range(len(own))] for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    return [len({r.shard for r in rows if r.link == g}) for g, n in enumerate(groups) if n > 1]


def test_only_groups_larger_than_a_shard_are_divided(spark):
    assert shards_of_groups(spark, [50, 30, 340] + [1] * 580, 10) == [1, 1, 4]


def test_groups_stay_whole_when_nearly_all_rows_are_linked(spark):
    assert set(shards_of_groups(spark, [2, 3, 4] * 640 + [1] * 240, 6)) == {1}


def test_top_inner_products(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from cohortframe.llm.vector_search import top_inner_products

    vectors = np.random.default_rng(1).normal(size=(300, 8)).round(2).tolist()
    vectors[5] = vectors[10] = vectors[15]
    rows = [*enumerate(vectors), (900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in top_inner_products(table, F.col("id") % 50 == 0).collect()} == expected
    assert top_inner_products(table.limit(0), F.lit(True)).collect() == []


def test_grades_on_held_out_texts():
    import numpy as np

    from cohortframe.llm import quality

    draw = random.Random(5)
    grades = np.array([draw.randrange(3) for _ in range(1500)])
    marks = {0: "awful", 1: "### ", 2: ""}  # invented signs of each grade
    texts = [quality.features(" ".join([f"w{draw.randrange(200)}" for _ in range(50)] + [marks[g]])) for g in grades]
    model = quality.fit(texts[:1000], grades[:1000], 2)
    scores = np.array([model.weights[t].sum() for t in texts[1000:]])
    assert ((model.tails(scores)[:, -1] >= 0.5) == (grades[1000:] == 2)).mean() > 0.97
    assert np.isfinite(model.tails(np.array([model.score(None), model.score("")]))).all()


@pytest.mark.parametrize("missing", [0, 1, 2])
def test_labels_without_one_of_the_grades(missing):
    """With invented signs of each grade."""
    import numpy as np

    from cohortframe.llm import quality

    draw = random.Random(5)
    grades = np.array([draw.choice([g for g in range(3) if g != missing]) for _ in range(600)])
    texts = [quality.features(f"w{draw.randrange(50)} " * 30 + ("awful", "###", "fine")[g]) for g in grades]
    model = quality.fit(texts, grades, 2)
    top = model.tails(np.array([model.weights[t].sum() for t in texts]))[:, -1]
    assert ((top >= 0.5) == (grades == 2)).mean() > 0.97
    assert quality.fit(texts, np.zeros(600, int), 2).tails(np.zeros(1))[0, -1] < 0.1
    assert quality.fit([], np.zeros(0, int), 2).tails(np.zeros(1))[0, -1] == 1


def test_words_count_as_a_whole():
    from cohortframe.llm.quality import features

    clause = "これは句読点のない長い文章で最後に毒のある言葉"
    assert set(features("harmless")) != set(features("harmful")) and set(features("walked")) & set(features("walker"))
    assert set(features(clause + "一二三")) - set(features(clause + "四五六"))


def test_url_rules_and_empty_urls(spark):
    from cohortframe.llm.url_filter import judged

    urls = ["http://A.net/x?y", "https://www.example.net/en/1", "http://b.org/fr/2", "http://c.example.com/de/", "http://net?x", None, "no scheme"]
    rows = judged(spark.createDataFrame([*enumerate(urls)], "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.net", "/x", "net/"), ("www.example.net", "/en/1", "example.net/en/"), ("b.org", "/fr/2", "org/fr/"),
        ("c.example.com", "/de/", "example.com/de/"), ("net", "", None), ("", "", None), ("", "", None),
    ]
    assert [r.verdict for r in rows[:4]] == ["block", "allow", "allow", "block"] and {r.verdict for r in rows} == {"allow", "block"}


def test_shingles_ignore_case_and_kind_of_white_space():
    from cohortframe.llm.ngram_join import shingles

    assert shingles(b"a b c d e f").tolist() == shingles(b"A B\tc d\ne f ").tolist()


def test_urls_of_unseen_domains(spark):
    """URLs made up for the test: blocked ones are long, full of digits and parameters, whatever their domain."""
    from cohortframe.llm.url_filter import judged

    rules = [(f"{kind}{i}.{end}", "/", verdict) for i in range(3) for end in ("com", "org") for kind, verdict in (("win", "block"), ("lib", "allow"))]

    def url(host: str, i: int, bad: bool) -> str:
        return f"http://{host}/{i * 7919 % 100000}/{i * 104729}?a={i}&b={i * 31}&c=9" if bad else f"http://{host}/books/{'abcdefgh'[i % 8]}/page"

    rows = [(i, url(host, i, verdict == "block")) for i, (host, _, verdict) in enumerate(rules * 60)]
    unseen = [(10_000 + i, url(f"new{i % 9}.com", i + 3, i % 2 == 0)) for i in range(200)]
    found = {r.page_id: r for r in judged(spark.createDataFrame(rows + unseen, "page_id long, url string"), rules).collect()}
    right = [found[i].rule is None and found[i].verdict == ("allow" if i % 2 else "block") for i, _ in unseen]
    assert sum(right) >= 190

    # One blocked .com domain says nothing of other ones.
    rules = (("bad.com", "/", "block"), ("old.org", "/", "allow"))
    rows = [(i, f"http://{('bad.com', 'old.org', 'new.com')[i % 3]}/{i // 3}") for i in range(300)]
    found = judged(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null")
    assert {r.verdict for r in found.collect()} == {"allow"}


def test_words_are_encoded_like_whole_texts():
    """Random texts of awkward characters, made up for the test."""
    from random import Random

    from cohortframe.llm.inputs import tokenizer_file
    from cohortframe.llm.token_files import WordEncoder

    draw, signs = Random(3), ["a", "B", " ", "  ", "\n", "\t", "\xa0", "'s", "é", "e\u0301", "中", "12", ".", "\x1c", "<|endoftext|>", "\r\n", "🙂"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(3000)]
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    assert encoder.encode(texts) == encoder.packed(texts)
    assert encoder.encode(texts[::-1]) == encoder.packed(texts[::-1])


def test_remembered_words_do_not_slow_down_the_encoder():
    """Words made up for the test."""
    from time import process_time

    from cohortframe.llm.inputs import tokenizer_file
    from cohortframe.llm.token_files import WordEncoder

    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))

    def seconds() -> float:
        began = process_time()
        for _ in range(200):
            encoder.encode(["a few known words"])
        return process_time() - began

    encoder.encode(["a few known words"])
    before = seconds()
    encoder.encode(["x " + " ".join(f"w{i}" for i in range(300_000))])
    assert seconds() < 5 * before + 0.1


def test_encoder_forgets_words_beyond_its_memory(monkeypatch):
    from cohortframe.llm import token_files
    from cohortframe.llm.inputs import tokenizer_file

    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    encoder = token_files.WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    for at in range(0, 400, 40):
        texts = ["x " + " ".join(f"w{i}" for i in range(at, at + 40))]
        assert encoder.encode(texts) == encoder.packed(texts)
        assert len(encoder.known) <= 140
