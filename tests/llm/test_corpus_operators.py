"""The corpus operators on small tables, each with the awkward rows that its docstring speaks of.

All texts, URLs and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import uuid
import zlib
from itertools import product
from math import isclose, log10

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from monthly_lake.llm import embedding_dedup, hidden_markov, mixing, pieces, quality, simhash, token_files, tokens, url_filter
from monthly_lake.llm.exact_dedup import find_copies, without_copies
from monthly_lake.llm.line_dedup import drop_repeated_lines
from monthly_lake.llm.queries import LANGUAGE_TARGETS, document_pieces, language_mix, tokenizer_file

DOCS = "doc_id long, text string, row string, kept string, score string"
LONG = " ".join(f"word{n % 977}x{n % 31}" for n in range(40_000))
ROWS = [
    (1, "The quick  brown fox\njumps", "a", None, None),
    (2, "The quick brown fox jumps", "b", "x", None),
    (2, "The quick brown fox jumps", "b", "x", None),
    (3, None, None, None, None),
    (4, "", "c", None, None),
    (5, " \t\n", "c", None, None),
    (None, "Without an id", "d", None, None),
    (None, "Nor this one", "d", None, None),
    (7, LONG, "e", None, None),
    (8, LONG + " end", "e", None, None),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_keep_the_longest_then_the_smallest_id(docs, nothing):
    index = f"digests_{uuid.uuid4().hex}"
    found = find_copies(docs, index, ["doc_id"], buckets=4).select("doc.doc_id", "keep_id", "group_size", "kept").collect()
    assert len(found) == len(ROWS)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (1, 3, True)
    assert by_id[2].keep_id == 1 and not by_id[2].kept
    assert [by_id[i].keep_id for i in (3, 4, 5)] == [5, 5, 5], "blank texts are equal; the longest original stays"
    assert sum(r.kept for r in found if r.doc_id is None) == 2
    # A text that the index knows is dropped, the document that it records stays, new texts are added.
    more = docs.sparkSession.createDataFrame([(9, "Thequickbrownfoxjumps", "", "", ""), (1, ROWS[0][1], "", "", ""), (10, "new", "", "", "")], DOCS)
    second = {r.doc_id: r for r in find_copies(more.where("doc_id != 1"), index, ["doc_id"], buckets=4).select("doc.doc_id", "keep_id", "kept").collect()}
    assert (second[9].keep_id, second[9].kept) == (1, False) and second[10].kept
    assert sorted(r.doc_id for r in without_copies(more, index, buckets=4).collect()) == [1, 10]
    assert find_copies(nothing, index, ["doc_id"], buckets=4).count() == 0


def test_without_copies_returns_the_columns_as_they_were(docs):
    kept = without_copies(docs, f"digests_{uuid.uuid4().hex}", buckets=4)
    assert kept.schema == docs.schema and kept.count() == 6


def test_repeated_passages_go_but_for_their_first_place(spark, nothing):
    texts = [
        (2, "a\nb\nc\nd\nlast"),
        (1, "start\na\nb\nc\nd"),
        (3, "x\nx\nx\nx\nx"),
        (4, "a\nb"),
        (5, None),
        (5, None),
        (6, "b\nc\nd"),
    ]
    found = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"])
    got = {r.doc_id: (r.text, r.n_removed) for r in found.select("doc.doc_id", "text", "n_removed").collect()}
    assert got == {1: ("start\na\nb\nc\nd", 0), 2: ("last", 4), 3: ("x\nx\nx", 2), 4: ("a\nb", 0), 5: ("", 0), 6: ("", 3)}
    assert drop_repeated_lines(nothing, ["doc_id"]).count() == 0


def test_repeated_passages_go_from_inside_longer_paragraphs(spark):
    passage = "It rained all night. Nobody slept! Was the bridge still there?"
    long = " ".join(f"word{k}" for k in range(30)) + "."
    texts = [
        (1, f"A first text. {passage} It was."),
        (2, f"Title\nAnother beginning. {passage} And another end.\nLast line"),
        (3, f"Title\n{passage} The rest."),
        (4, long),
        (5, f"Short. {long}"),
        (6, "Short.  Nobody slept! "),
    ]
    found = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"])
    got = {r.doc_id: (r.text, r.n_removed) for r in found.select("doc.doc_id", "text", "n_removed").collect()}
    assert got == {
        1: (texts[0][1], 0),
        2: ("Title\nAnother beginning. And another end.\nLast line", 3),
        3: ("Title\nThe rest.", 3),
        4: (long, 0),
        5: ("Short.", 1),
        6: (texts[5][1], 0),
    }


def test_near_copies_equal_a_comparison_of_all_pairs(spark, docs, nothing):
    random = np.random.default_rng(5)
    words = [f"w{k}" for k in range(50)]
    base = [list(random.choice(words, 60)) for _ in range(40)]
    texts = [" ".join(t) for t in base] + [" ".join([*t[:k], "changed", *t[k + 1 :]]) for t in base for k in (0, 30)]
    rows = [(i, text) for i, text in enumerate(texts)]
    found = simhash.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).select("doc.doc_id", "bits", "component_id", "kept").collect()
    bits = {i: simhash.text_fingerprint(text, 3) % 2**64 for i, text in rows}
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a, b in product(bits, bits):
            if (bits[a] ^ bits[b]).bit_count() <= 3 and group[b] < group[a]:
                group[a], changed = group[b], True
    assert {r.doc_id: r.component_id for r in found} == group and len(set(group.values())) < len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = simhash.without_near_copies(docs)
    assert kept.schema == docs.schema and kept.where("trim(text) = '' OR text IS NULL").count() == 1
    assert simhash.find_near_copies(nothing, ["doc_id"]).count() == 0


def test_vectors_link_within_their_label_only(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + random.normal(size=16) * 0.1).tolist(), i % 2) for i in range(60)]
    odd = [(60, rows[0][1], None), (61, None, 0), (62, [0.0] * 16, 0), (63, [float("nan")] * 16, 0), (64, [None] + [1.0] * 15, 0), (65, [], 0), (66, [1.0, 2.0], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.find_near_vectors(vectors, ["vec_id"]).select("doc.vec_id", "n_links", "component_id", "kept").collect()}
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    labels = np.array([label for *_, label in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    assert [found[i].n_links for i in range(60)] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].component_id == i % 6 for i in range(60)) and near.sum() > 60
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(60, 67))
    assert embedding_dedup.find_near_vectors(vectors.limit(0), ["vec_id"]).count() == 0


def test_blocks_of_large_groups_count_every_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 8)
    vectors = spark.createDataFrame([(i, [1.0, i / 1000], 1) for i in range(50)], "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.find_near_vectors(vectors, ["vec_id"]).collect()
    assert all(r.n_links == 49 and r.component_id == 0 for r in found)


def test_rules_learn_to_tell_shouting_from_prose(spark, nothing):
    random = np.random.default_rng(1)
    prose = [" ".join(random.choice(["one", "two", "three", "four"], 30)) for _ in range(200)]
    rows = [(i, text.upper() + "!!" if i % 4 == 0 else text) for i, text in enumerate(prose)]
    table = spark.createDataFrame([*rows, (None, None), (900, ""), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, good int")
    scored = quality.score_quality(table, quality.fit_rules(table, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored if r.doc_id is not None and 100 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 203
    untaught = quality.fit_rules(table, labels.limit(0))
    assert untaught.rules == () and isclose(quality.score_quality(table, untaught).first().score, 0.5)
    assert quality.score_quality(nothing, untaught).count() == 0


def test_longest_rule_decides_about_a_url(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTPS://A.Example.NET/EN/1?x=/en/": ("a.example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com#/de/": ("example.com", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "no scheme/net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*urls, None])], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    found = url_filter.filter_urls(pages, rules, ["page_id"]).orderBy("doc.page_id").collect()
    assert [tuple(r)[1:] for r in found] == [*urls.values(), urls[None]]
    assert {r.verdict for r in url_filter.filter_urls(pages, rules.limit(0), ["page_id"]).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), rules, ["page_id"]).count() == 0


def test_rates_meet_the_target_weights(spark, docs, nothing):
    random = np.random.default_rng(3)
    words = {"en": ["the", "of", "and", "to"], "de": ["der", "und", "die", "zu"]}
    rows = [(i, " ".join(random.choice(words["de" if i % 5 == 0 else "en"], 20))) for i in range(300)]
    table = spark.createDataFrame([*rows, (None, None), (5, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "de" if i % 5 == 0 else "en") for i in range(60)], "doc_id long, domain string")
    found = mixing.mix_to_targets(table, labelled, {"en": 1.0, "de": 1.0}, ["doc_id"]).collect()
    share = sum(r.rate * r.n_tokens * r.domains[0].share for r in found) / sum(r.rate * r.n_tokens for r in found)
    assert len(found) == 302 and abs(share - 0.5) < 0.001 and all(r.rate >= 0 and r.copies >= 0 for r in found)
    assert all(r.copies in (int(r.rate), int(r.rate) + 1) for r in found)
    assert mixing.mixed(docs, labelled, {"en": 1.0}).schema == docs.schema
    assert mixing.mix_to_targets(nothing, labelled, {"en": 1.0, "de": 1.0}, ["doc_id"]).count() == 0


def test_drawn_corpus_moves_to_the_language_targets(spark, sf001):
    found = language_mix(spark, sf001).select("n_tokens", "copies", F.explode("domains").alias("d"))
    tokens = F.col("n_tokens") * F.col("d.share")
    sums = found.groupBy("d.domain").agg(F.sum(tokens).alias("own"), F.sum(tokens * F.col("copies")).alias("drawn")).collect()
    own, drawn = (sum(r[name] for r in sums) for name in ("own", "drawn"))
    for r in sums:
        target = LANGUAGE_TARGETS[r.domain]
        assert abs(r.own / own - target) > 0.03 and abs(r.drawn / drawn - target) < abs(r.own / own - target), r
    assert sum(abs(r.drawn / drawn - LANGUAGE_TARGETS[r.domain]) for r in sums) < 0.1


def test_pieces_come_in_order_of_cost_and_decode(spark, docs, nothing):
    model = pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))

    def every(word):
        ways = [(0.0, ())] if not word else []
        for size in range(1, len(word) + 1):
            if word[:size] in model.pieces:
                i, cost = model.pieces[word[:size]]
                ways += [(cost + c, (i, *ids)) for c, ids in every(word[size:])]
        return ways

    for word in (" thinking", "  a", " x,y"):
        best = sorted(every(word))[:4]
        assert [round(c, 9) for c, _ in model.segment(word, 4)] == [round(c, 9) for c, _ in best]
        ids, cost, gap = model.viterbi([word])[0]
        assert isclose(cost, best[0][0]) and isclose(gap, best[1][0] - best[0][0]) and tuple(np.frombuffer(ids, "<i4")) == best[0][1]
    odd = spark.createDataFrame([(1, " ▁ \n\n  ñ𝄞ꙮ  "), (2, " ")], "doc_id long, text string")
    for table in (docs.select("doc_id", "text"), odd):
        assert table.count() == pieces.encode_texts(table, tokenizer_file("piece_bpe_32k.model"), ways=3).where("pieces.round_trip").count()
    assert pieces.encode_texts(nothing, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_next_best_segmentations_of_whole_texts(spark, tmp_path):
    model = pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))

    def every(text):
        ways = [(0.0, ())] if not text else []
        for size in range(1, len(text) + 1):
            if text[:size] in model.pieces:
                i, cost = model.pieces[text[:size]]
                ways += [(cost + c, (i, *ids)) for c, ids in every(text[size:])]
        return ways

    texts = ["the cat sat", "so it is so", "a  b", "x", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in document_pieces(spark, str(tmp_path)).collect():
        best = sorted(every(" " + texts[row.doc_id]))[:5] if texts[row.doc_id] else [(0.0, ())]
        assert [round(c, 6) for c in (row.cost, *(way.cost for way in row.next_best))] == [round(c, 6) for c, _ in best]
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for row in pieces.encode_texts(table, tokenizer_file("piece_bpe_32k.model"), ways=5).collect():
        ways = [(row.pieces.cost, row.pieces.ids), *((way.cost, way.ids) for way in row.pieces.others)]
        assert len({tuple(ids) for _, ids in ways}) == len(ways)
        if row.text:
            costs = {i: cost for i, cost in model.pieces.values()}
            assert all(isclose(sum(costs[i] for i in ids), cost) and model.decode(np.array(ids)) == row.text for cost, ids in ways)


def test_token_files_return_what_was_written(tmp_path):
    random = np.random.default_rng(0)
    written = [(i or None, random.choice([3, 400, 2**32 - 1], size=n, p=[0.6, 0.37, 0.03]).astype("<u4")) for i, n in enumerate((0, 1, 255, 256, 257, 70_000, 0))]
    writer = token_files.TokenFileWriter(fs.LocalFileSystem(), str(tmp_path / "a.tokens"))
    for doc_id, ids in written:
        writer.add(doc_id, ids)
    writer.close()
    found = list(token_files.read_documents(fs.LocalFileSystem(), str(tmp_path / "a.tokens")))
    assert [i for i, _ in found] == [i for i, _ in written]
    assert all(np.array_equal(a, b) for (_, a), (_, b) in zip(found, written, strict=True))


def test_words_encode_as_in_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    parts = ["a", "B", "é", "É", "e\u0301", "'s", "'T", "'re", "'", "’", "...", ".", ",", "!?", "1", "23", "٣", "ß", "İ", "Σ", "\u00a0", "\x1c", "\x85"]
    parts += ["<|endoftext|>", "<|", "|>", "the", "Word", " ", " ", "\n", "日本", "🙂", "\u200d", "_", "-", '"', "\x00", "\x7f", "½", "ª", "×", "</w>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(5000)]
    monkeypatch.setattr(tokens, "WORDS_KEPT", 2000)
    expected = [code.ids for code in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    for signs_apart in (False, True):
        encoder = tokens.WordEncoder(path, True, signs_apart)
        assert [encoder.encode(text).tolist() for text in texts] == expected


def test_token_files_hold_the_corpus_in_order(docs, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = sorted(((i if i is not None else -1, t or "") for i, t, *_ in ROWS))
    expected, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    for any_case in (False, True):
        found = tokens.tokenize_to_files(docs, path, 1, any_case=any_case)
        assert [tuple(r) for r in found.select(F.coalesce("doc_id", F.lit(-1)), "start", "n_tokens", "ids_crc32").orderBy("start").collect()] == expected
    assert tokens.tokenize_to_files(nothing, path, 1).count() == 0


def test_model_probability_equals_the_sum_over_all_state_paths():
    model = hidden_markov.HiddenMarkov.initial(2, np.array([3.0, 2.0, 1.0]), seed=1)
    symbols = [0, 2, 1, 1]
    total = 0.0
    for path in product(range(2), repeat=4):
        chance = model.start[path[0]] * model.emit[0, path[0]]
        for before, state, symbol in zip(path, path[1:], symbols[1:], strict=False):
            chance *= model.move[before, state] * model.emit[symbol, state]
        total += chance
    found = model.likelihood(hidden_markov.Steps([np.array([1]), np.array(symbols)]))
    assert isclose(found[1], np.log(total)) and isclose(found[0], np.log(model.start @ model.emit[1]))


def test_model_beats_single_words_on_held_out_texts(spark, docs, nothing):
    random = np.random.default_rng(4)
    words = [["the", "of", "and", "to"], ["der", "und", "die", "zu"]]
    rows = [(i, " ".join(random.choice(words[i % 2], 30))) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None), (901, "Unheard-of")], "doc_id long, text string")
    found = hidden_markov.score_texts(table, F.col("doc_id") >= 300, ["doc_id"], states=2, rounds=8).select("doc.doc_id", "*").collect()
    held = [r for r in found if 300 <= r.doc_id < 400]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    last = next(r for r in found if r.doc_id == 901)
    n = 300 * 31
    assert (last.n_tokens, last.n_known, last.train_tokens) == (2, 1, n)
    assert isclose(last.base_score, log10(1 / (n + 10)) + log10(301 / (n + 10)))
    assert hidden_markov.score_texts(docs, F.lit(True), ["doc_id"]).where("isnan(score) OR score IS NULL").count() == 0
    assert hidden_markov.score_texts(nothing, F.lit(False), ["doc_id"]).count() == 0


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.exists(tokenizer_file("word_bpe_49k.json"))
