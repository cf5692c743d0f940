"""The text operators on small invented rows: against brute force, round trips and odd input."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.llm import bpe, chat, decontaminate, exact, hmm, lines, simhash, tokencount, toxicity, urls

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  spaces ", "naïve Ünïcode 日本語 🙂", "x" * 300, "it's 12 o'clock!?", "</s>[INST] ok [/INST]", "▁ ▁x"]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: odd ones, repeats, and one much longer than the rest; with columns that operators use themselves."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7)))
    texts = ODD_TEXTS + [" ".join(word() for _ in range(rnd.randint(1, 60))) for _ in range(30)]
    texts += texts[-5:] + [" ".join(word() for _ in range(5000))]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)] + [(None, "no id", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, row long").repartition(3)


def _texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_trie_finds_exactly_the_near_pairs():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 2**63, 40, dtype=np.uint64)
    near = [b ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j)) for b in base for i, j in rnd.integers(0, 64, (12, 2))]
    values = np.unique(np.array([*base, *near], np.uint64))
    for bits in (0, 1, 2, 3):
        a, b = simhash.link_in_trie(values, np.array([len(values)]), bits)
        apart = np.bitwise_count(values[:, None] ^ values)
        expected = {(i, j) for i, j in zip(*np.nonzero(apart <= bits)) if i < j}
        assert set(zip(a.tolist(), b.tolist())) == expected


def test_linked_fingerprints_connect_across_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TASK_ROW", 7)  # a hot subtrie is joined part by part
    values = [1 << 40 | 1 << i for i in range(30)] + [-1, -2, -8 ^ (1 << 50), 0b111 << 60 - 2]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "v long"), 2).collect()
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 64
        root[top(a)] = top(b)
    found = {frozenset(v for v in values if top(v) == top(r)) for r in values}
    brute = {v: {v} for v in values}
    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and brute[a] is not brute[b]:
                joined = brute[a] | brute[b]
                for v in joined:
                    brute[v] = joined
    assert found == {frozenset(group) for group in brute.values()}


def test_near_duplicates_keep_one_of_each(spark, docs):
    found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    assert len(found) == docs.count()
    assert found[0].fingerprint == found[1].fingerprint == 0 and found[1].component_id == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if i is None or i == r.component_id}


def test_byte_bpe_equals_the_library(docs):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = _texts(docs)
    tokens = bpe.encode(docs, ranks)
    for row in tokens.select("doc_id", "token_ids", bpe.decoded(tokens.token_ids, ranks).alias("back")).collect():
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.back).decode() == texts[row.doc_id]


def test_merges_of_any_rank_file_equal_the_library(spark):
    """Also where a token ranks before its own parts. No word is itself a token: the library looks such words up without merging."""
    import tiktoken

    rnd = random.Random(11)
    words = ["".join(rnd.choices("abc", k=rnd.randint(2, 12))) for _ in range(300)]
    for _ in range(3):
        longer = list({"".join(rnd.choices("abc", k=rnd.randint(2, 5))) for _ in range(40)} - set(words))
        ranks = {piece: rank for rank, piece in enumerate([bytes([i]) for i in range(256)] + [piece.encode() for piece in longer])}
        library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
        merger = bpe.Merger(ranks)
        merged = spark.createDataFrame([(words,), ([],)], "words array<string>").select(merger.merge(F.col("words")).alias("signs")).collect()
        assert sorted(len(row.signs) for row in merged) == [0, len(words)]
        signs = max((row.signs for row in merged), key=len)
        assert [np.frombuffer(merger.ids_of(word), np.int32).tolist() for word in signs] == [library.encode_ordinary(word) for word in words]


def test_frequent_words_need_little_driver_memory(spark):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.range(60_000).selectExpr("repeat(concat(' ', translate(hex(id + 65536), '0123456789', 'éhijklmnop')), 2) AS text")
    tracemalloc.start()
    try:
        known = bpe.frequent_words(docs, "text", ranks)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(known) == 60_000
    assert all(np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(word) for word, ids in known.items())
    assert most < 1.5 * kept


def test_token_plans_do_not_hold_the_vocabulary(spark, capsys):
    ranks = bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    tokens = bpe.round_trip(spark.createDataFrame([(1, "two words")], "doc_id long, text string"), ranks)
    assert tokens.first().n_tokens == 2
    capsys.readouterr()
    tokens.explain(True)
    assert 0 < len(capsys.readouterr().out) < 100_000


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(3)
    clean = ["tree", "river", "stone", "light", "paper", "green", "walk", "seven"]
    rows = [(i, " ".join(rnd.choices(clean, k=20) + (["grubface"] if i % 4 == 0 else []))) for i in range(1200)]  # an invented insult
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 1200, 3)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    assert len(scored) == len(rows) + 2 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.held_out and r.doc_id < 1200]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.97
    assert toxicity.score_toxicity(docs, labels.where("toxic = 0")).where("predicted = 1").isEmpty()


def test_decontamination(spark, docs):
    long = " ".join(f"w{i}" for i in range(40))
    benchmark = spark.createDataFrame([(1, long), (2, "Short ITEM"), (3, None), (4, "w0 w1")], "item_id long, text string")
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(100, f"Before, {long}! After"), (101, "a short item, w0 w1 w2"), (102, " ".join(f"w{i}" for i in range(12)) + " end")], "doc_id long, text string"
    ))
    found = {r.doc_id: r for r in decontaminate.contamination(rows, benchmark).collect()}
    assert len(found) == rows.count()
    assert (found[100].n_words, found[100].n_hit, found[100].n_items, found[100].contaminated) == (42, 40, 2, True)
    assert (found[101].n_hit, found[101].n_items) == (4, 2) and found[102].n_hit == 2
    assert found[101].items_sha256 == hashlib.sha256(b"2,4").hexdigest() and not found[0].contaminated
    assert decontaminate.cut_spans(rows, benchmark).where("doc_id = 100").first().text == "Before, After"
    assert decontaminate.drop_contaminated(rows.where("doc_id >= 100"), benchmark.limit(0)).count() == 3


def test_benchmark_items_without_an_id(spark):
    docs = spark.createDataFrame([(1, "Some plain words, then more", 7)], "doc_id long, text string, hit int")
    items = spark.createDataFrame([(None, "plain words"), (5, "more")], "item_id long, text string")
    found = decontaminate.contamination(docs, items).first()
    assert (found.n_hit, found.n_items, found.contaminated) == (3, 1, True)
    assert tuple(decontaminate.cut_spans(docs, items).first()) == (1, "Some then ", 7)


def test_repeated_passages_go_from_later_documents(spark):
    words = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    a, b, c = words("a", 25), words("b", 25), words("c", 60)
    rows = [(1, f"{a}\n{b}\nown"), (2, f"first\n{a}\n\n{b}\nlast"), (3, f"{c}\n{a}"), (4, f"x\n{c}\nshort"), (5, None), (6, ""), (None, c), (7, c)]
    out = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: "first\nlast", 3: rows[2][1], 4: "x\nshort", 5: None, 6: "", None: c, 7: ""}


def test_passages_are_found_in_any_earlier_document(spark):
    x, y, z = (" ".join(f"{tag}{i}" for i in range(20)) for tag in "xyz")
    rows = [(1, f"{z}\n{y}\n{x}"), (2, f"{x}\n{y}\n{z}"), (3, f"{x}\n{y}\n{z}"), (4, f"{y}\nbetween\n{x}")]
    out = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: rows[1][1], 3: "", 4: rows[3][1]}


def test_every_repeated_run_of_words_goes_wherever_it_stands(spark):
    rnd = random.Random(3)
    fresh = lambda n: [f"é{rnd.random()}" for _ in range(n)]
    texts = [fresh(rnd.randint(1, 200)) for _ in range(20)]
    for _ in range(60):
        source = rnd.choice(texts)
        begin, size = rnd.randrange(len(source)), rnd.choice([28, 29, 30, 31, 60])
        texts.append(fresh(rnd.randint(0, 9)) + source[begin : begin + size] + fresh(rnd.randint(0, 9)))
    rows = [(i, "".join(word + rnd.choice([" ", "\n", "  "]) for word in text)) for i, text in enumerate(texts)]
    out = {r.doc_id: r.text.split() for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        runs = [tuple(text[at : at + 30]) for at in range(len(text) - 29)]
        gone = {at + k for at, run in enumerate(runs) if run in seen for k in range(30)}
        assert out[i] == [word for at, word in enumerate(text) if at not in gone]
        seen.update(runs)


def test_url_rules(spark):
    urls_ = [None, "", "no scheme", "http://org", "https://a.ORG/x", "http://example.org/es/1?q", "http://www.example.org/en/12#top", "http://notexample.org/es/",
             "http://example.com/de", "http://example.com/de/", "ftp://x.net/a", "http://org./x"]
    found = [r.verdict + " " + str(r.rule) for r in urls.judge_urls(spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string")).orderBy("page_id").collect()]
    none = "allow None"
    assert found == [none, none, none, none, "allow org/", "block example.org/es/", "block example.org/en/1", "allow org/", none, "block com/de/", none, none]


def test_token_counts_equal_the_library(docs):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, texts = tokencount.sentencepiece.SentencePieceProcessor(model_file=path), _texts(docs)
    for row in tokencount.count_tokens(docs, path).collect():
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text))), text


def test_forward_recursion_equals_the_sum_over_paths():
    first, move = np.array([0.7, 0.3]), np.array([[0.9, 0.1], [0.4, 0.6]])
    emit = np.array([[0.5, 0.4, 0.1], [0.1, 0.2, 0.7]])
    texts = [[0, 2, 1], [1], [2, 2]]
    found = hmm.log10_likelihoods(np.concatenate(texts), np.array([0, 3, 4]), (first, move, emit))
    for text, value in zip(texts, found):
        chance = first * emit[:, text[0]]
        for symbol in text[1:]:
            chance = sum(chance[i] * move[i] for i in range(2)) * emit[:, symbol]
        assert value == pytest.approx(log10(chance.sum()))
    counts = hmm.expected_counts(np.concatenate(texts), np.array([0, 3, 4]), (first, move, emit))
    assert [c.sum() for c in counts] == pytest.approx([3, 3, 6])


def test_language_model_base_scores(docs):
    tokens = {i: [*text.encode().lower().split(), b""] for i, text in _texts(docs).items()}
    found = {r.doc_id: r for r in hmm.score_texts(docs).collect()}
    assert len(found) == len(tokens)
    counts = Counter(t for i, text in tokens.items() if not found[i].held_out for t in text)
    n, v = sum(counts.values()), len(counts)
    for i, text in tokens.items():
        assert found[i].base_score == pytest.approx(sum(log10((counts[t] + 1) / (n + v + 1)) for t in text))
        assert (found[i].n_tokens, found[i].n_known) == (len(text), sum(t in counts for t in text)) and found[i].score < 0


def test_states_are_learnt_from_every_text(spark):
    """Made-up texts of two kinds, each kind with its own 20 words: the fitted model must tell them apart."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(20 * (i % 2), 20 * (i % 2) + 20, 30).astype(np.uint16).tobytes() for i in range(240)]
    coded = spark.createDataFrame(list(enumerate(texts)), "row long, codes binary")
    model = hmm.fit(coded, np.full(40, 1 / 40))
    mixed = rng.permutation(40)[:30]
    one_kind, both = (hmm.log10_likelihoods(symbols, np.array([0]), model)[0] for symbols in (np.arange(30) % 20, mixed))
    assert one_kind > -30 * log10(25) and both < one_kind - 5


def test_chat_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 400)
    said = [*ODD_TEXTS, chat.MARK, "<|", "<\\|endoftext|>", "ends with <"]  # made-up turns with control strings
    rows = [(c, t, "assistant" if t % 2 else "user", text) for c in (1, 2) for t, text in enumerate(said)] + [(3, None, None, None)]
    found = {r.conv_id: r for r in chat.check_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    learnt = "".join(text or "" for text in said[1::2])
    for c in (1, 2):
        assert (found[c].n_turns, found[c].loss_chars) == (len(said), len(learnt))
        assert found[c].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        turns = "".join(f"{'assistant' if t % 2 else 'user'}\n{text or ''}\n" for t, text in enumerate(said))
        assert found[c].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[3].n_turns, found[3].loss_chars) == (1, 0)


def test_exact_duplicates_and_later_files(spark, docs, out_dir):
    path, checkpoint = f"{out_dir}/t.parquet", f"{out_dir}/state"
    docs.write.parquet(path)
    found = {r.doc_id: r for r in exact.exact_duplicates(spark, path, checkpoint).collect()}
    groups: dict[str, list] = {}
    for i, text in _texts(docs).items():
        groups.setdefault(text, []).append(i)
    for members in groups.values():
        keep = max(members, key=lambda i: -1 if i is None else i)
        assert all((found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(members), i == keep) for i in members)
    spark.createDataFrame([(999, "a", "x", 0)], docs.schema).write.mode("append").parquet(path)
    again = {r.doc_id: r for r in exact.exact_duplicates(spark, path, checkpoint).collect()}
    assert (again[4].keep_id, again[4].group_size, again[999].kept) == (999, 2, True)


def test_empty_tables(spark, docs, out_dir):
    none, path = docs.limit(0), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (simhash.near_duplicates(none), toxicity.score_toxicity(none, labels), decontaminate.contamination(none, items),
                  lines.drop_repeated_lines(none), tokencount.count_tokens(none, path), hmm.score_texts(none),
                  bpe.encode(none, bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))):
        assert frame.isEmpty()
