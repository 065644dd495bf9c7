"""Each corpus operator against a plain version of itself, on rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from math import log

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from shiftwise.llm import (
    bpe_relations, exact_dedup, kneser_ney, packing, quality, range_coder, simhash, token_files, trie_counts, url_templates, vector_search,
)
from shiftwise.llm.tokenizing import SPLIT_PATTERN, read_text
from shiftwise.runtime import run_folder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = "the river runs under old stone bridges while herons wait for silver fish near reeds".split()


def _texts() -> list[str | None]:
    """Invented texts: missing, empty, blank, odd spacing, copies, and a long one."""
    rng = random.Random(3)
    long = " ".join(rng.choices(WORDS, k=4000))
    base = [" ".join(rng.choices(WORDS, k=60)) for _ in range(12)]
    near = [b + " today" for b in base[:4]]
    return [None, "", " ", "a", "A", "  two  spaces\n here ", "don't \t stop\n\n", "Été ß 中文 <|endoftext|>", long, long.upper(), *base, *near, base[0], base[0]]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns whose names the operators use inside."""
    rows = [(i * 3, t, "x", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, part int, keep_id int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    found.encode_special_tokens = True
    return found


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_packing_places_every_token_once(docs, tokenizer):
    pieces = packing.pack(docs, read_text(f"{FOLDER}/byte_bpe_50k.json"), capacity=256).toPandas()
    for i, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == 3 * i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [(s, zlib.crc32(ids[s : s + n])) for s, n in zip(own.start, own.length)] == list(zip(own.start, own.ids_crc32))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256


def test_quality_model_ranks_unseen_texts():
    rng = random.Random(5)
    marks = ["grim", "plain", "bright"]  # a made-up sign of each grade
    grades = np.array([i % 3 for i in range(600)])
    slots = [quality.hashed(" ".join(rng.choices(WORDS, k=30) + [marks[g]])) for g in grades]
    model = quality.fit(slots[:450], grades[:450])
    assert (np.diff(model.thresholds) > 0).all()
    expected = model.reaches(np.array([model.weights[s].sum() for s in slots[450:]])).sum(1)
    assert (np.round(expected) == grades[450:]).mean() > 0.95


def test_quality_stage_keeps_columns_and_passes_unrated(spark, docs):
    model = quality.train(docs, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, grade int"))
    kept = quality.accepted(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_trie_counts_match_each_word_alone():
    rng = random.Random(1)
    scores = {bytes(p, "ascii"): -rng.random() * 9 - 1 for p in ("a", "b", "ab", "ba", "aba", "bb", "abab")}
    words = {bytes("".join(rng.choices("ab", k=rng.randint(1, 9))), "ascii") for _ in range(200)}

    def best(word: bytes) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        ends = [(best(word[: -len(p)]), s) for p, s in scores.items() if word.endswith(p)]
        return max((b[0] + s, b[1] + 1) for b, s in ends)

    assert trie_counts.terminal_counts(words, trie_counts.with_endings(scores)) == {w: best(w)[1] for w in words}


def test_token_counts_of_whole_texts_follow_the_corpus(docs, tokenizer):
    json, ranks = read_text(f"{FOLDER}/byte_bpe_50k.json"), bpe_relations.read_ranks(read_text(f"{FOLDER}/byte_bpe_50k.tiktoken"))
    ids = Counter(i for text in _texts() for i in tokenizer.encode(text or "", add_special_tokens=False).ids)
    counts = {r.id: r.n for r in trie_counts.piece_counts(docs, json).collect()}
    assert counts == ids
    total = log(sum(ids.values()) + len(ranks))

    def plain(word: bytes) -> int:
        best = [(0, 0)]  # of equal scores, and most pieces here have equal ones, the first and so longest last piece counts
        for end in range(1, len(word) + 1):
            ways = [(best[i][0] + round(1e9 * (log(ids[ranks[word[i:end]]] + 1) - total)), best[i][1] + 1) for i in range(end) if word[i:end] in ranks]
            best.append(max(ways, key=lambda way: way[0]))
        return best[-1][1]

    found = _by_id(trie_counts.token_counts(docs, trie_counts.log_probabilities(ranks, counts)))
    for i, text in enumerate(_texts()):
        words = Counter(regex.findall(SPLIT_PATTERN, text or ""))
        assert (found[3 * i].n_words, found[3 * i].n_tokens) == (words.total(), sum(n * plain(w.encode()) for w, n in words.items()))


def test_urls_follow_rules_then_templates(spark):
    urls = [f"http://a.site.com/bad/1{i}" for i in range(40)] + [f"http://a.site.com/good/1{i}" for i in range(40)]
    urls += ["http://A.site.com/bad/29?x=1", "http://a.site.com/good/29#y", "no scheme", None, "http://other.net"]
    rules = (("site.com", "/bad/1", "block"), ("com", "/good/1", "allow"))
    found = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    rows = {r.page_id: tuple(r)[1:] for r in found.collect()}
    assert len(rows) == len(urls) and rows[0] == ("a.site.com", "/bad/10", "site.com/bad/1", "block")
    assert rows[80] == ("a.site.com", "/bad/29", None, "block") and rows[81] == ("a.site.com", "/good/29", None, "allow")
    assert rows[82][:3] == rows[83][:3] == ("", "", None) and rows[84][:2] == ("other.net", "")


def test_urls_learn_from_labelled_pages_that_no_rule_fits(spark):
    # Made-up pages: every address and text is invented for the test.
    rows = [(f"http://a.net/{path}/{i}", f"<p>{text}</p>") for path, text in (("x", "Best Casino"), ("y", "<a casino>News</a>")) for i in range(60)]
    rows += [("http://a.net/x/99", None), ("http://a.net/y/99", None)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_templates.judge_urls(pages, unwanted=url_templates.names_offers(pages.html)).collect()}
    assert found == {i: "block" if "/x/" in url else "allow" for i, (url, _) in enumerate(rows)}


def test_rules_on_one_path_do_not_decide_others(spark):
    urls = [f"http://a.com/de/{i}" for i in range(40)] + [f"http://a.com/en/{i}" for i in range(5)]
    found = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {r.page_id: r.verdict for r in found.collect()} == {i: "block" if i < 40 else "allow" for i in range(45)}


def test_no_task_holds_a_whole_host(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert "Window" not in url_templates.judge_urls(pages)._jdf.queryExecution().toString()


def test_relational_bpe_matches_the_library(docs):
    ranks = read_text(f"{FOLDER}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe_relations.read_ranks(ranks), special_tokens={})
    found = _by_id(bpe_relations.encode_and_decode(docs, ranks))
    for i, text in enumerate(_texts()):
        ids = library.encode_ordinary(text or "")
        wanted = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[3 * i])[1:] == wanted


def test_vector_search_is_exact_with_ties_and_gaps(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 20) / 4]) for i in range(300)]
    rows += [(300, None), (301, [None] * 20), (302, [float("nan")] * 20), (None, [0.5] * 20), (303, [1e6] * 20)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in [*rows[:300], rows[-1]]}
    wanted = [
        (q, rank, i, s) for q in range(0, 300, 50)
        for rank, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)
    ]
    assert sorted(map(tuple, found)) == wanted


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(4)
    for ids in (np.zeros(0, "<u4"), np.array([9], "<u4"), np.full(3000, 7, "<u4"), np.tile(rng.integers(0, 50_000, 700), 6).astype("<u4")):
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()
    coded = range_coder.encode(ids)
    coded.block_crc32[1] ^= 1
    with pytest.raises(ValueError, match="block 1 is damaged"):
        range_coder.decode(coded)


def test_token_files_give_back_every_document(spark, docs, tokenizer):
    path = run_folder(spark, "test_token_files")
    token_files.write_token_files(docs, path, read_text(f"{FOLDER}/byte_bpe_50k.json"))
    found, start = _by_id(token_files.read_token_files(spark, path)), 0
    for i, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[3 * i]) == (3 * i, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_exact_duplicates_by_text(docs):
    texts = {3 * i: (t or "").encode().lower() for i, t in enumerate(_texts())}
    found = _by_id(exact_dedup.duplicate_groups(docs))
    for i, text in texts.items():
        group = [j for j, other in texts.items() if other == text]
        assert tuple(found[i]) == (i, max(group), len(group), i == max(group), hashlib.sha256(text).hexdigest())
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))


def test_merged_filters_count_like_one():
    prints = np.random.default_rng(0).integers(0, 50, 500).astype(np.uint64) << np.uint64(58)
    slots = {}
    for part in np.split(prints, 5):
        for slot, remainders, counts in exact_dedup.filter_slots(part, 4):
            slots.setdefault(slot, []).append((np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.int64)))
    merged = {}
    for slot, parts in slots.items():
        for r, c in zip(*exact_dedup.count_remainders(*(np.concatenate(x) for x in zip(*parts)))):
            merged[(slot << 60) | int(r)] = int(c)
    assert merged == dict(zip(*(x.tolist() for x in np.unique(prints, return_counts=True))))


def test_near_duplicates_by_bit_distance(docs):
    prints = {3 * i: simhash.fingerprint(t or "") for i, t in enumerate(_texts())}
    component = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            component[i] = min(component[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    found = _by_id(simhash.near_duplicate_groups(docs))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert simhash.one_of_each_group(docs).count() == len(set(component.values()))


def test_links_find_every_pair_within_three_bits(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = list({b ^ sum(1 << bit for bit in rng.sample(range(64), n)) for b in base for n in range(5)})
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = {tuple(r) for r in simhash.links(spark.createDataFrame(rows, "vertex long, fingerprint long")).collect()}
    assert found == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_ngram_probabilities_sum_to_one(spark, order):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randint(0, 12))) for _ in range(300)]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), order)
    assert model.n_tokens == sum(len(t.split()) + 1 for t in texts) + 1
    every = np.append(kneser_ney.tokens(" ".join(WORDS)), kneser_ney.tokens("unseen")[0])
    seen = kneser_ney.tokens(max(texts, key=len))[: order - 1]
    for last in (kneser_ney.START, kneser_ney.tokens("river")[0], kneser_ney.tokens("unseen")[0], seen[-1]):
        context = seen.copy() if last == seen[-1] else np.full(order - 1, last, np.uint64)
        chances, known, _ = model.log10(np.vstack([np.repeat(context[:, None], len(every), 1), every]))
        assert abs((10**chances).sum() - 1) < 1e-9 and known.tolist() == [True] * (len(every) - 1) + [False]


def test_trigram_scores_match_plain_counting(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS[:6], k=rng.randrange(30))) for _ in range(60)]
    counts = {3: Counter(), 2: Counter(), 1: Counter()}
    for text in texts:
        words = ["<", "<", *text.split(), ">"]
        counts[3].update(zip(words, words[1:], words[2:]))
    for n in (2, 1):
        counts[n].update(gram[1:] for gram in counts[n + 1])

    def chance(gram: tuple) -> float:
        if not gram:
            return 1 / (len(counts[1]) + 1)
        table = counts[len(gram)]
        cut = kneser_ney.discounts([sum(c == i for c in table.values()) for i in range(1, 5)])
        after = [c for g, c in table.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return (table[gram] - cut[min(table[gram], 3)] + sum(cut[min(c, 3)] for c in after) * chance(gram[1:])) / sum(after)

    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    tested = [*texts[:3], "river the unseen runs river"]
    found = kneser_ney.score(spark.createDataFrame(list(enumerate(tested)), "doc_id long, text string").selectExpr("doc_id", "true held_out", "text"), model)
    for row in found.collect():
        words = ["<", "<", *tested[row.doc_id].split(), ">"]
        assert row.score == pytest.approx(sum(np.log10(chance(g)) for g in zip(words, words[1:], words[2:])))


def test_operators_take_an_empty_table(spark, docs):
    none = docs.where("false")
    tokenizer, ranks = (read_text(f"{FOLDER}/byte_bpe_50k.{kind}") for kind in ("json", "tiktoken"))
    token_files.write_token_files(none, path := run_folder(spark, "test_empty"), tokenizer)
    for found in (
        packing.pack(none, tokenizer), token_files.read_token_files(spark, path), bpe_relations.encode_and_decode(none, ranks),
        trie_counts.piece_counts(none, tokenizer), trie_counts.token_counts(none, trie_counts.log_probabilities({b"a": 0}, {})), exact_dedup.duplicate_groups(none), simhash.near_duplicate_groups(none),
        kneser_ney.train_and_score(none), url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string")),
    ):
        assert found.isEmpty()
