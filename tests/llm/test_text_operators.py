"""Text operators against brute-force versions, on rows made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from clickpulse.llm import (decontamination, language, pieces, quality, repeats, secrets, sharding, simhash,
                            toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("river stone garden window candle bridge market winter silver thunder basket harbour meadow lantern "
         "copper village orchard blanket station feather").split()


def prose(seed, size):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(size)) + "."


ODD = [None, "", " \n\t", "a", "é́ ▁ 日本 😀\x00", "x" * 3000, "!!! ???", "12 34"]


@pytest.fixture(scope="module")
def texts():
    made = [prose(i, 60 + i) for i in range(30)]
    return ODD + made + made[:4] + [made[5] + " " + made[6], made[7].upper(), made[8] + " tail", ODD[5]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en" if i % 2 else None, "src", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_spans_match_brute_force(documents, texts):
    owner = {}
    data = [(text or "").encode() for text in texts]
    for i, text in enumerate(data):
        for k in range(len(text) - 49):
            owner.setdefault(text[k:k + 50], i)
    found = {row.doc_id: row for row in repeats.cut_repeats(documents).collect()}
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if owner[text[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        assert bytes(found[i].kept) == bytes(x for x, out in zip(text, gone) if not out), i
        assert sum(span.end - span.begin for span in found[i].spans) == sum(gone)


def test_groups_match_brute_force(documents, texts):
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(x, 42) for x in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes)))
    groups = list(range(len(prints)))
    for _ in prints:
        groups = [min(groups[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    found = {row.doc_id: row for row in simhash.near_duplicates(documents).collect()}
    assert [found[i].fingerprint % 2 ** 64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == groups


def test_documents_with_null_or_repeated_ids_stay(spark, tmp_path):
    texts = [prose(3000 + i, 80) for i in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[4]), (9, texts[4]),
            (None, texts[4]), (5, texts[2]), (None, texts[5]), (5, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    expected = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[4]), (None, texts[5]),
                (5, texts[6])]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    spark.createDataFrame([(1, texts[5]), (2, texts[6])], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(expected[:5], key=str)


def test_shard_links_connect_what_pairs_connect():
    random_bits = np.random.default_rng(1)
    seeds = random_bits.integers(0, 2 ** 63, 8, dtype=np.uint64)
    flips = np.uint64(1) << random_bits.integers(0, 20, (400, 3)).astype(np.uint64)
    values = np.unique(seeds[random_bits.integers(0, 8, 400)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])

    def count(links):
        root = {int(v): int(v) for v in values.view(np.int64)}
        before = None
        while root != before:
            before = dict(root)
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return len(set(root.values()))

    signed = values.view(np.int64).tolist()
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2 ** 64).bit_count() <= 4]
    assert count(simhash.shard_links(values, 4)) == count(pairs)


def test_shards_are_even_and_slots_gapless(documents, texts):
    rows = sharding.shard_documents(documents, 4).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    sizes = [sum(row["size"] for row in rows if row.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(row["size"] for row in rows)
    for k in range(4):
        slots = sorted(row.slot for row in rows if row.shard == k)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6])
def test_pieces_restore_every_text(documents, texts, dropout):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_pieces(path), SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(documents.select("doc_id", "text"), model, dropout)
    rows = encoded.collect()
    assert all(row.restored for row in rows)
    again = {row.doc_id: row.text for row in pieces.decode(encoded, model).collect()}
    assert [again[i] for i in range(len(texts))] == [text or "" for text in texts]
    if not dropout:
        for row in rows:
            if "▁" not in (texts[row.doc_id] or ""):
                assert row.pieces == library.encode(texts[row.doc_id] or ""), row.doc_id


def test_likely_merges_hold_every_merge_and_little_else():
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.likely[pieces._slot(model.merges)].all()
    assert model.likely.mean() < 0.1


def test_most_merges_are_found_without_a_search():
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held = model.merges[model.held[pieces._slot(model.merges)]]
    assert (held == model.merges).mean() > 0.9


def test_long_words_are_merged_like_short_ones():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "".join(random.Random(8).choices("aeinorst", k=3000)) + " and short"
    data = np.frombuffer(text.encode(), np.uint8)
    tokens, _ = pieces.encode_texts(data, np.array([0, len(data)]), pieces.load_pieces(path), 0.0, 1)
    assert tokens.tolist() == SentencePieceProcessor(model_file=path).encode(text)


def test_dropout_varies_from_one_occurrence_to_the_next():
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = b" ".join([b"information"] * 3000)

    def forms(dropout, seed=1):
        tokens, _ = pieces.encode_texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), model, dropout, seed)
        assert pieces.decode_ids(tokens.tolist(), model) == text
        split, done = [], []
        for piece in tokens.tolist():
            if model.piece_bytes[piece].startswith(b" "):
                done.append(tuple(split))
                split = []
            split.append(piece)
        return [*done[1:], tuple(split)]

    plain, varied = forms(0.0), forms(0.1)
    assert len(varied) == 3000 and len(set(plain)) == 1 and len(set(varied)) > 10
    assert 0.1 < sum(form != plain[0] for form in varied) / 3000 < 0.95
    assert forms(0.1) == varied != forms(0.1, seed=2)


def test_varied_words_go_on_from_the_merge_they_skip(monkeypatch):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    merge, begun = pieces.merge_chunks, []
    monkeypatch.setattr(pieces, "merge_chunks", lambda symbols, *rest: begun.append(len(symbols)) or merge(symbols, *rest))
    text = b" ".join([b"information"] * 3000)
    pieces.encode_texts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), model, 0.1, 1)
    assert sum(begun) < 0.5 * len(text)


@pytest.mark.parametrize("dropout", [0.02, 0.1, 0.6, 1.0])
def test_varied_words_equal_words_merged_from_the_start(dropout):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick = np.random.default_rng(5)
    words = ["\u2581information", "\u2581the", "\u2581a", "\u2581" + "abcde" * 9, "\u2581unbelievable", "\u2581qzx"]

    def laid_out(chosen):
        starts = np.append(0, np.cumsum([len(word) for word in chosen]))
        places = np.concatenate([np.arange(len(word)) for word in chosen])
        return model.symbols[[ord(c) for word in chosen for c in word]], starts, places

    def by_chunk(symbols, chunk, amount):
        return [symbols[chunk == i].tolist() for i in range(amount)]

    which = pick.integers(0, len(words), 400)
    keys = pick.integers(0, 1 << 63, 400).astype(np.uint64)
    symbols, starts, places = laid_out([words[i] for i in which])
    expected = by_chunk(*pieces.merge_chunks(symbols, starts, keys, places, model, dropout), 400)
    symbols, starts, places = laid_out(words)
    steps = []
    plain = by_chunk(*pieces.merge_chunks(symbols, starts, keys[:len(words)], places, model, 0, steps), len(words))
    again, varied, part = pieces.merge_varied(symbols, starts, steps, which, keys, model, dropout)
    made = [plain[i] for i in which]
    for i, own in zip(again.tolist(), by_chunk(varied, part, len(again))):
        made[i] = own
    assert made == expected


def test_only_texts_that_decode_to_the_same_bytes_are_restored():
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Some texts are deliberately no valid UTF-8, made up for this test.
    texts = [b"", b"two words", b"\x80", "h\u00e9llo  \u2581 w\n".encode(), b"ab\xffcd", b"\xc3", b" ", b"last", b""]
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(text) for text in texts]))
    tokens, cuts = pieces.encode_texts(data, starts, model, 0.1, 1)
    for changed in (None, cuts[1], cuts[8] - 1):
        if changed is not None:
            tokens[changed] = model.first_byte + 1
        expected = [pieces.decode_ids(tokens[a:b].tolist(), model) == text for a, b, text in zip(cuts, cuts[1:], texts)]
        assert pieces.restored_texts(tokens, cuts, data, starts, model).tolist() == expected
    assert expected.count(True) >= 4 and expected.count(False) >= 3


def test_leaks_are_found_word_for_word_and_reworded(spark, texts):
    items = [(i, prose(500 + i, 30) + " The answer is " + prose(900 + i, 6)) for i in range(12)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    words = items[3][1].split()
    reworded = " ".join(word for i, word in enumerate(words) if i % 6 or i > 30)
    rows = [(i, text) for i, text in enumerate(texts)] + [
        (1000, prose(1, 200) + " " + items[2][1] + " " + prose(2, 100)), (1001, prose(3, 50) + " " + reworded)]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1000, 2), (1001, 3)]


def test_copies_are_found_with_thousands_of_items(spark):
    # Benchmark items made up for the test.
    items = [(i, prose(7000 + i, 38)) for i in range(2000)]
    rows = [(i, prose(i, 70) + " " + text + " " + prose(i + 1, 70)) for i, text in items[::20]]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(i, i) for i, _ in rows} <= {(row.doc_id, row.item_id) for row in found}


def test_leaks_of_any_length_are_found(spark):
    # Benchmark items made up for the test.
    sizes = [1, 3, 4, 5, 6, 9, 14, 20, 26, 38, 45, 70, 160, 300]
    items = [(i, prose(7000 + i, 38)) for i in range(100)] + [(5000 + n, prose(9000 + n, n)) for n in sizes]
    items = [(i, text.replace(" ", f"x{i} ").replace(".", f"x{i}.")) for i, text in items]
    rows = [(i, prose(i, 70) + " " + text + " " + prose(i + 1, 70)) for i, text in items]
    expected = {(i, i) for i, _ in rows}
    for i, text in items[106:]:
        words = text.split()
        kept = len(words) - max(1, len(words) // 4)
        words[:kept] = [word if k % 3 else f"other{k}" for k, word in enumerate(words[:kept])]
        rows.append((i + 10000, prose(i, 70) + " " + " ".join(words) + " " + prose(i + 1, 70)))
        expected.add((i + 10000, i))
    benchmark = spark.createDataFrame([(i, text, " ".join(text.split()[-max(1, len(text.split()) // 4):]))
                                       for i, text in items], "item_id long, text string, answer string")
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected


def test_common_words_is_the_longest_common_subsequence():
    pick = random.Random(4)
    for _ in range(50):
        a, b = ([pick.randrange(5) for _ in range(pick.randrange(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_words(a, b) == table[-1][-1]


def test_secrets_are_masked_and_numbers_stay(spark):
    # Keys and numbers made up for the test.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    rows = [(i, f'see token = "{key}" here', "src") for i, key in enumerate(keys)]
    rows += [(100 + i, f"order {5000000000000000 + i * 7919} arrived", "src") for i in range(40)]
    rows += [(200, None, None), (201, "", "src"), (202, f"{keys[0]} {keys[0]}", "src")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, path string")
    scored = secrets.scan(documents)
    for row in scored.collect():
        assert rows[[r[0] for r in rows].index(row.doc_id)][1][row.start:].startswith(row.value)
    masked = {row.doc_id: row.text for row in secrets.redact(documents, scored).collect()}
    assert all(secrets.MASK in masked[i] for i in range(40))
    assert all(masked[100 + i] == rows[40 + i][1] for i in range(40))
    assert masked[200] is None and masked[201] == ""


def test_short_and_dotted_secrets_are_masked(spark):
    # Credentials made up for the test.
    held = ['password = "Tr0ub4dor&3"', "db_password: hunter2!x", "API_KEY='QwErTyUiOpAsDfGhJkLz'", 'pwd="a@b.c$d!e"',
            "key SG.abcdefghijklmnop1234.qrstuvwxyz567890ABCD", "sent eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0NTY3.c2lnbmF0dXJl"]
    values = ["Tr0ub4dor&3", "hunter2!x", "QwErTyUiOpAsDfGhJkLz", "a@b.c$d!e", held[4][4:], held[5][5:]]
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    rows = [(i, f"we {text} here", "src") for i, text in enumerate(held)]
    rows += [(100 + i, f'token = "{key[:8 + i % 30]}" and', "src") for i, key in enumerate(keys)]
    rows += [(200 + i, f"order {5000000000000000 + i * 7919} arrived", "src") for i in range(60)]
    rows += [(300 + i, f"the secret: {word} is all", "src") for i, word in enumerate(WORDS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, path string")
    masked = {row.doc_id: row.text for row in secrets.redact(documents, secrets.scan(documents)).collect()}
    for i, value in enumerate(values):
        assert masked[i] == rows[i][1].replace(value, secrets.MASK)
    assert all(masked[i] == text for i, text, _ in rows if i >= 200)


def test_very_long_keys_and_many_candidates(spark):
    # Keys made up for the test.
    dotted = "eyJhbGciOiJIUzI1NiIs" + ".abcdefghijklmnop1234" * 50_000
    many = " ".join(f"id {hashlib.sha1(str(i).encode()).hexdigest()}" for i in range(30_000))
    documents = spark.createDataFrame([(1, f"see {dotted} here", "a"), (2, many, "b")],
                                      "doc_id long, text string, path string")
    found = secrets.findings(documents).groupBy("doc_id").agg(F.count("*").alias("n"), F.max("start").alias("last"))
    assert {tuple(row) for row in found.collect()} == {(1, 1, 4), (2, 30_000, len(many) - 40)}


def test_reviewed_findings_train_the_forest(spark):
    """Reviewers took keys for secrets only in deployment files. All keys are made up."""
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(120)]
    rows = [(i, f"id {key} end", "docs/list" if i % 2 else "deploy", "x", 1.0) for i, key in enumerate(keys)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, path string, secrets string, score double")
    reviewed = secrets.findings(documents.where("doc_id < 80")).withColumn("label", (F.col("doc_id") % 2 == 0).cast("double"))
    masked = secrets.redact(documents, secrets.scan(documents, reviewed))
    assert masked.columns == documents.columns
    for row in masked.collect():
        assert (secrets.MASK in row.text) == (row.doc_id % 2 == 0) and row.secrets == "x"


def test_short_secrets_are_masked_wherever_they_stand_alone(spark):
    scored = spark.createDataFrame([(1, "a$b\\E1", 1.0)], "doc_id long, value string, score double")  # made up
    documents = spark.createDataFrame([(1, "use a$b\\E1, not xa$b\\E12")], "doc_id long, text string")
    assert secrets.redact(documents, scored).first().text == f"use {secrets.MASK}, not xa$b\\E12"


def test_spans_that_differ_in_a_few_bytes_stay(spark):
    base = "".join(chr(97 + (7 * i * i + i) % 26) for i in range(120))
    rows = [(0, base)]
    for i, start in enumerate(range(0, 108, 3), 1):
        changed = list(base)
        for at in (start, start + 4, start + 8):
            changed[at] = chr(97 + (ord(changed[at]) - 97 + i) % 26)
        rows.append((i, "".join(changed)))
    owner = {}
    for i, text in rows:
        for k in range(len(text) - 49):
            owner.setdefault(text[k:k + 50], i)
    for row in repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text, gone = rows[row.doc_id][1], set()
        for k in range(len(text) - 49):
            if owner[text[k:k + 50]] < row.doc_id:
                gone.update(range(k, k + 50))
        assert sum(span.end - span.begin for span in row.spans) == len(gone), row.doc_id


def test_empty_tables_give_empty_results(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    findings = secrets.scan(empty.select("doc_id", "text", F.col("source").alias("path")))
    for frame in (repeats.cut_repeats(empty), simhash.near_duplicates(empty), sharding.shard_documents(empty, 3),
                  pieces.encode(empty.select("doc_id", "text"), pieces.load_pieces(path)), findings,
                  decontamination.leaks(empty, benchmark),
                  language.identify(empty.select("doc_id", "text"), language.train(empty))):
        assert frame.count() == 0


def test_classifiers_learn_from_small_tables(spark):
    # Insults made up for the test mark the toxic half; shouting marks the poor half.
    rows, marks = [], []
    for i in range(400):
        text = prose(i, 40)
        toxic, poor = i % 2, i % 3 == 0
        if toxic:
            text = text.replace(" ", " you zorgface ", 3)
        if poor:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text, None, None, None))
        marks.append((i, int(not poor), toxic))
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(ODD)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*marks, (1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    truth = {i: (good, toxic) for i, good, toxic in marks}
    good = quality.score(documents.select("doc_id", "text"), quality.quality_model(documents, labels)).collect()
    bad = toxicity.score(documents.select("doc_id", "text"), toxicity.train(
        toxicity.labelled_texts(documents, labels, "toxic", F.lit(True), 1000))).collect()
    for scored, column in ((good, 0), (bad, 1)):
        assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
        right = [(row.score >= 0.5) == bool(truth[row.doc_id][column]) for row in scored if row.doc_id in truth]
        assert sum(right) >= 0.95 * len(right)


def test_language_is_learned_from_characters(spark):
    rows = [(i, text, lang, None, None) for i, (lang, text) in enumerate(
        [("aa", "kala mana rata " * 5), ("bb", "wix qoz jub " * 5)] * 10)]
    model = language.train(spark.createDataFrame([*rows, (98, "x", None, None, None)], SCHEMA))
    asked = spark.createDataFrame([(1, "rata kala"), (2, "QOZ wix"), (3, None), (4, "12 !")], "doc_id long, text string")
    found = {row.doc_id: row for row in language.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert found[3].score == 0
