"""Corpus operators against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from botsift.llm import decontamination, main_text, packing, quality_rules, repeats, separators, simhash, token_files, toxicity
from botsift.llm.passages import fit_attention, passage_features
from botsift.llm.queries import tokenizer_file
from botsift.llm.tokens import encoder
from botsift.scratch import new_path, open_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    made = [prose(rng.randint(60, 200)) for _ in range(30)]
    made += [made[0], made[0] + " end", made[1], prose(40) + " " + passage + " " + prose(30), passage + "\n" + prose(50)]
    return [*made, None, "", " \n ", "one", "İ! don't <|endoftext|>", "ab " * 500, prose(9_000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en", f"s{i % 2}", len(text or ""), "x") for i, text in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_have_the_ids_of_whole_texts(texts):
    known = encoder(tokenizer_file())
    odd = ["".join(random.Random(i).choice("ab'sS., !\n\téİΣ각\x85\xa0<|1́") for _ in range(40)) for i in range(500)]
    plain = [text or "" for text in texts] + odd
    assert known.encode(text.encode() for text in plain) == [known._plain(text) for text in plain]


def test_token_files_give_back_what_was_written(spark, documents, texts):
    folder = new_path(spark, "test")
    token_files.write_token_files(documents, folder, tokenizer_file(), 2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows][:2] == [None, 0] and len(rows) == documents.count()
    expected = lambda i: encoder(tokenizer_file())._plain(texts[i] or "") + b"\2\0\0\0"
    start = 0
    for row in rows:
        assert row.start == start and bytes(row.ids) == expected(4 if row.doc_id is None else row.doc_id)
        start += len(row.ids) // 4
    assert token_files.read_document(folder, 7).astype("<u4").tobytes() == expected(7)
    assert token_files.read_document(folder, 999) is None


def test_separators_are_stitched_across_blocks(spark):
    folder = new_path(spark, "test")
    files, path = open_folder(folder)
    files.create_dir(path)
    contents = {"a.bin": [5] * 11 + [9, 9, 1, 9], "b.bin": [], "c.bin": [1, 9, 2, 2]}
    for name, ids in contents.items():
        with files.open_output_stream(f"{path}/{name}") as out:
            out.write(np.array(ids, "<u4").tobytes())
    rows = separators.document_lengths(spark, folder, 9, block_ids=3).orderBy("file", "document").collect()
    assert [tuple(row) for row in rows] == [
        ("a.bin", 0, 0, 12), ("a.bin", 1, 12, 1), ("a.bin", 2, 13, 2), ("c.bin", 0, 0, 2), ("c.bin", 1, 2, 2)]


@pytest.mark.parametrize("seed", range(20))
def test_packing_holds_every_piece_once_in_few_bins(seed):
    rng = random.Random(seed)
    counts = dict(collections.Counter(rng.randint(1, 100) for _ in range(rng.choice([3, 30, 3000]))))
    bins = packing.pack_lengths(counts, 100)
    held = collections.Counter()
    for kind, n in bins:
        assert n > 0 and sum(length * k for length, k in kind) <= 100
        held.update({length: n * k for length, k in kind})
    assert held == counts
    # Fixing dominating sets must not cost bins, and best fit never takes over 11/9 of the least number and one more.
    least = max(-(-sum(length * n for length, n in counts.items()) // 100), sum(n for length, n in counts.items() if length > 50))
    assert sum(n for _, n in bins) <= min(sum(n for _, n in packing.best_fit(counts, 100)), 11 / 9 * least + 1)


def test_packed_sequences_hold_the_ids_of_all_documents(spark, documents, texts, data_dir):
    rows = corpus_pipeline.pack_sequences(spark, documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), data_dir).collect()
    sequences, found = collections.defaultdict(bytes), collections.defaultdict(bytes)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert len(sequences[row.sequence_id]) == 4 * row.offset and len(row.ids) == 4 * row.length
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) <= 4 * 2048
    for row in sorted(rows, key=lambda row: row.start):
        found[row.doc_id] += sequences[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)]
    assert found == {i: encoder(tokenizer_file())._plain(text or "") + bytes(4) for i, text in enumerate(texts)}


def test_near_duplicates_link_like_all_pairs(documents, texts):
    rows = simhash.near_duplicate_groups(documents).collect()
    points = [row.fingerprint for row in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in range(len(rows)) if bin((points[i] ^ points[j]) & simhash.ALL_BITS).count("1") <= 2) for i in range(len(rows))]
    least = {r: min(row.doc_id for row, x in zip(rows, root) if x == r and row.doc_id is not None) for r in set(root)}
    assert [row.component_id for row in rows] == [least[r] for r in root]


def test_trees_with_boundaries_lose_no_pair():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 1, dtype=np.uint64)
    near = centre ^ (np.uint64(1) << rng.integers(0, 64, (3_000, 3), dtype=np.uint64)).sum(1, dtype=np.uint64)
    tree = simhash.plant(near, 1 << 3, 2, 200, iter(range(10**6)))
    shards = [set(places.tolist()) for _, places in simhash.route(tree, near, np.arange(len(near)))]
    for i in range(0, len(near), 97):
        for j in np.flatnonzero(np.bitwise_count(near ^ near[i]) <= 2).tolist():
            assert any(i in shard and j in shard for shard in shards)


def test_repeats_are_cut_like_by_comparing_all_strings(documents):
    rows = repeats.without_repeats(documents, 64).select("text", "kept.*").collect()
    values = [(row.text or "").encode() for row in rows]
    seen = collections.Counter(value[i:i + 64] for value in values for i in range(len(value) - 63))
    for value, row in zip(values, rows):
        gone = np.zeros(len(value) + 1, bool)
        for i in range(len(value) - 63):
            if seen[value[i:i + 64]] > 1:
                gone[i:i + 64] = True
        assert bytes(row.bytes) == bytes(np.frombuffer(value, np.uint8)[~gone[:-1]])
        assert row.n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_strings_at_the_edges_of_a_common_passage_are_not_sorted_in_one_task(spark, texts, documents, monkeypatch):
    rng = random.Random(5)
    edge = lambda: "".join(rng.choice("abcdef ") for _ in range(80))
    common = texts[0][:100]
    pieces = [(bytes([i]), 5, 81, 1, (edge() + common).encode()[:144]) for i in range(100)]
    pieces += [(b"x", 7, 81, 1, pieces[3][4]), (b"y", 0, 2, 2, b"z" * 65)]
    left, counted = repeats.split_crowded(spark.createDataFrame(pieces, "digest binary, first long, n long, anchor long, piece binary"), 64, 1_000)
    assert [bytes(row.digest) for row in left.collect()] == [b"y"]
    found = collections.Counter((bytes(row.digest), row.first) for row in counted.collect())
    values = {(digest, first + i): piece[i:i + 64] for digest, first, n, anchor, piece in pieces[:-1] for i in range(n)}
    times = collections.Counter(values.values())
    assert found == {place: 1 for place, value in values.items() if times[value] > 1}
    monkeypatch.setattr(repeats, "CROWDED", 0)  # now every anchor counts as crowded
    test_repeats_are_cut_like_by_comparing_all_strings(documents)


def test_changed_benchmark_passages_are_found(spark, texts):
    item = " ".join(texts[0].replace("ß", "s").split()[:40])
    words = item.split()
    changed = " ".join("other" if i % 9 == 4 else word for i, word in enumerate(words))
    half = " ".join(words[:20])
    docs = spark.createDataFrame([(1, f"Before it, {item.upper()} and after"), (2, texts[5] + " " + changed), (3, half), (4, texts[6]), (5, None)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id int, text string"))
    assert sorted((row.doc_id, row.item_id) for row in found.collect()) == [(1, 7), (2, 7)]


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "So: alpha beta, gamma DELTA."), (2, "alpha beta delta gamma"), (3, "omega"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Alpha beta gamma delta"), (2, "omega!"), (3, "beta delta"), (4, " . "), (5, None)], "item_id int, text string")
    assert sorted((row.doc_id, row.item_id) for row in decontamination.contaminated(docs, items).collect()) == [(1, 1), (2, 3), (3, 2)]
    assert decontamination.contaminated(docs.limit(0), items).isEmpty() and decontamination.contaminated(docs, items.limit(0)).isEmpty()


def test_small_sources_are_judged_by_their_language(spark, texts):
    rng, words = random.Random(6), sorted(set(" ".join(text for text in texts[:30]).split()))
    prose = lambda: ".\n".join(" ".join(rng.choices(words, k=9)) for _ in range(20))
    junk = lambda: " ".join("".join(rng.choices("#$%&|ABC", k=7)) for _ in range(120))
    rows = [(i, prose(), "en", "large") for i in range(150)] + [(200 + i, prose(), "en", f"small {i}") for i in range(5)]
    rows += [(300 + i, junk(), "en", f"junk {i}") for i in range(3)] + [(400, junk(), "en", "large"), (401, junk(), None, None), (402, "", "en", "large")]
    verdicts = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert {row.doc_id for row in verdicts if not row.verdict.kept} == {300, 301, 302, 400, 401, 402}


def test_main_text_uses_the_path_of_the_host(spark):
    page = lambda body, menu="x": f"<html><body><nav>menu {menu}</nav><div class='story n12'>{body}</div><div class='comments'><p>{'a comment ' * 40}</p></div><div class=other><p>{'teaser ' * 9}</p></div></body>"
    rows = [(i, "https://a.example/x", page(f"<h1>T&amp;{i}</h1><p>Some  long\n text {'word ' * 20}</p><script>no()</script>")) for i in range(4)]
    rows += [(8, "https://a.example/y", page("<p>Short</p>")), (9, "", None), (10, None, "plain &lt;text")]
    texts = {row.page_id: row.text for row in main_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts[2] == "T&2\nSome long text " + " ".join(["word"] * 20)
    assert (texts[8], texts[9], texts[10]) == ("Short", "", "plain <text")


@pytest.mark.parametrize("outer", ["article", "div"])
@pytest.mark.parametrize("inner", ["<section><p>{}</p></section>", "<ul><li>{}</li></ul>", "<table><tr><td>{}</td></tr></table>"])
def test_long_parts_do_not_replace_their_article(outer, inner):
    long = " ".join(["word"] * 99)
    page = main_text.Page(f"<body><nav>menu</nav><{outer}><h1>Title</h1><p>Intro</p>{inner.format(long)}</{outer}><div class=x><p>teaser</p></div></body>")
    assert page.text(page.best()) == f"Title\nIntro\n{long}"


@pytest.mark.parametrize("start", [
    "<head><title>no</title><meta charset=utf-8><body>", "<head><title>no</title>", "<form><label>no</form>", "<p><button>no<p>",
    "<label><div>no</div></label>", "<option>no<option>no", "<datalist><option value=no></datalist>"])
def test_left_out_end_tags_do_not_silence_the_page(start):
    page = main_text.Page(f"<html>{start}<article><h1>Title</h1><p>Text</p></article>")
    assert page.text(page.best()) == "Title\nText"


ARTICLE = f"<h1>Title</h1><p>{' '.join(['word'] * 30)}</p>"


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>", "<div class='no-sidebar'>{}</div>", "<div id=content-with-sidebar>{}</div>",
    "<article>{}<p class=advert>buy</p><p class='notice small'>read this</p></article>",
    "<main><article><p>teaser</p></article><article>{}</article><article><p>other</p></article></main>",
    "<div class=banner>{}</div>"])
def test_layout_classes_notices_and_teasers(page):
    page = main_text.Page(f"<body><nav>menu</nav>{page.format(ARTICLE)}</body>")
    assert page.text(page.best()) == "Title\n" + " ".join(["word"] * 30)


def test_a_text_has_the_same_features_alone_and_among_others(texts):
    values = [(text or "").encode() for text in texts]
    together, each = passage_features(values)
    ends = np.cumsum(each)
    for value, n, end in zip(values, each, ends):
        alone, count = passage_features([value])
        assert count == [n] and (alone == together[end - n:end]).all()


def test_text_statistics():
    assert quality_rules._measure("a b c\na b c\nÉ# x\n".encode())[:5] == (8, 9, 1, 1, 6)
    assert quality_rules._measure(b"") == (0,) * 7


def test_ordinal_regression_recovers_ordered_grades():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4_000, 5)).astype(np.float32)
    grade = np.searchsorted([0, 1, 2], x @ [1, -1, 2, 0, 0] + rng.logistic(size=4_000) / 4)
    weights, cuts = toxicity.fit_ordinal(x[:3_000], grade[:3_000])
    assert (np.diff(cuts) > 0).all()
    assert (np.searchsorted(cuts, x[3_000:] @ weights) == grade[3_000:]).mean() > 0.75


def test_attention_finds_the_passage_that_decides(texts):
    bags = [[text] * 3 + ([text[:400].replace(" ", "$$ ")] if i % 2 else [text]) for i, text in enumerate(texts[:30] * 4)]
    x, each = passage_features(["".join(part[:1024].ljust(1024, "x")[:900] for part in bag).encode() for bag in bags])
    label = np.arange(len(bags)) % 2 == 0
    model = fit_attention(x[:each[:80].sum()], each[:80], label[:80].astype(int))
    score = model.forward(x[each[:80].sum():], each[80:])["score"]
    assert ((score > 0.5) == label[80:]).mean() > 0.9


def test_pipeline_keeps_columns_and_survives_odd_and_empty_tables(spark, documents, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for docs in (documents, documents.limit(0)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.store(stage(spark, docs, folder), "stage")
            assert docs.columns == columns, name
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
