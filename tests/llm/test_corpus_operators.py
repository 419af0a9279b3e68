"""Corpus operators on small made-up tables, against plain-Python versions of the same rules."""

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from litscope.llm import (chat_format, fingerprints, jaccard_join, language_spans, line_quality, packing, personal_data, pieces,
                          repeated_passages, sharding)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: long and short, copies, near copies, shared passages, odd characters, nulls and repeated rows."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(60, 200)) for _ in range(60)]
    texts += texts[:10]
    for text in texts[10:30]:
        words = text.split(" ")
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    shared = sentence(rng, 20)
    texts += [f"{sentence(rng, 55)}\n{shared}\nÄéß 日本 {i}" for i in range(6)]
    texts += [None, "", " \t\n", "one", "one two", "a" * 3000, ("x y z " * 400).strip(), sentence(rng, 20_000)]
    out = [(i, t, "en" if i % 2 else None, "host", len(t or ""), 1, 2, "r") for i, t in enumerate(texts)]
    return out + [out[3], (7, "another text under a used id", None, None, 5, 1, 2, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_keep_copies_together_and_balance(docs, rows, empty):
    placed = sharding.assign_shards(docs, shards=4).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(r[0] for r in rows)
    for shard in range(4):
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))
    assert all(len({r["shard"] for r in placed if (r["text_crc32"], r["size"]) == key}) == 1 for key in {(r["text_crc32"], r["size"]) for r in placed})
    assert sharding.assign_shards(empty).count() == 0


def test_heaviest_items_go_first():
    assert sharding.least_loaded([1, 5, 4, 3, 3], 2) == [1, 0, 1, 1, 0]


def test_packing_covers_every_token_once(docs, rows, empty):
    sizes = (256, 1024)
    packed = packing.pack_documents(docs, sizes).collect()
    assert sum(r["length"] for r in packed) == sum(len((r[1] or "").encode()) + 1 for r in rows)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence"], []).append(r)
    for members in sequences.values():
        members.sort(key=lambda r: r["position"])
        used = 0
        for r in members:
            assert r["position"] == used
            used += r["length"]
        assert members[0]["sequence_length"] == min(s for s in sizes if s >= used)
    assert packing.pack_documents(empty, sizes).count() == 0


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_measures(docs, rows, empty):
    got = line_quality.judge_quality(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in got) == Counter((r[0], *plain_measures(r[1])) for r in rows)
    assert line_quality.judge_quality(empty).count() == 0


def test_frequent_lines_go_and_copies_stay(spark):
    rng = random.Random(1)
    notice = "all rights reserved by the people who wrote this page"
    table = [(i, f"{sentence(rng, 60)}\n{notice}", "host") for i in range(30)]
    copied = sentence(rng, 40) + "\n" + sentence(rng, 40)
    table += [(100 + i, copied, "host") for i in range(40)] + [(200, "\n".join([notice] * 6 + [sentence(rng, 5)]), "host")]
    made = spark.createDataFrame(table, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_quality.keep_good_documents(made).collect()}
    assert 200 not in kept and all(notice not in kept[i] for i in range(30))
    assert all(kept[100 + i] == copied for i in range(40))


def test_every_line_of_a_notice_goes(spark):
    # Made-up pages: each under one of several notices, and edited copies of one page.
    rng = random.Random(4)
    notices = [[sentence(rng, 9) for _ in range(n)] for n in (2, 8, 20)]
    table = [(100 * k + i, "\n".join([sentence(rng, 60), *notice]), "host") for k, notice in enumerate(notices) for i in range(60)]
    long_notice = [sentence(rng, 40) for _ in range(2)]
    table += [(300 + i, "\n".join([*(sentence(rng, 12) for _ in range(9)), *long_notice]), "host") for i in range(60)]
    page = [sentence(rng, 20 + i) for i in range(8)]
    for i in range(60):
        lines = list(page)
        lines[i % len(page)] += f" edit {i}"
        table.append((400 + i, "\n".join(lines), "host"))
    made = spark.createDataFrame(table, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in line_quality.keep_good_documents(made, min_left=0.0).collect()}
    assert kept == {i: text if i >= 400 else "\n".join(x for x in text.split("\n") if x not in sum(notices, long_notice)) for i, text, _ in table}


@pytest.mark.parametrize(("words", "similarity"), [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_similar_documents_are_linked(docs, rows, empty, words, similarity):
    def shingles(text):
        found = WORD.findall((text or "").lower())
        return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()

    sets = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min(sets[i][0] for i in range(len(sets)) if group[i] == g) for g in group}
    got = jaccard_join.join_similar(docs, words, similarity).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == Counter((k, len(s), lowest[group[i]]) for i, (k, s) in enumerate(sets))
    assert jaccard_join.join_similar(empty).count() == 0


def test_only_documents_in_question_are_joined(spark):
    # Made-up pages: most of them unlike, some copied with one word changed, some without id or given twice.
    rng = random.Random(9)
    table = [(i, sentence(rng, 80)) for i in range(500)]
    table += [(1000 + i, table[i][1] + " again") for i in range(20)] + [table[30], (None, sentence(rng, 80)), (31, sentence(rng, 80))]
    made = spark.createDataFrame(table, "doc_id long, text string")
    kept = jaccard_join.drop_near_copies(made).collect()
    assert Counter(map(tuple, kept)) == Counter(table[:500] + table[-2:])
    ids = made.selectExpr("doc_id as id", "text")
    listed = jaccard_join.mark_listed(ids, ids.where("id is null or id >= 1000").select("id")).where("listed").collect()
    assert {r["id"] for r in listed} >= {None, *range(1000, 1020)} and len(listed) < 30


def test_repeated_passages_go(docs, rows, empty):
    size, first = repeated_passages.LENGTH, {}
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for key, data in texts:
        for i in range(len(data) - size + 1):
            first[data[i:i + size]] = min(key, first.get(data[i:i + size], key))
    expected = Counter()
    for key, data in texts:
        gone = {j for i in range(len(data) - size + 1) if first[data[i:i + size]] < key for j in range(i, i + size)}
        rest = bytes(b for i, b in enumerate(data) if i not in gone)
        expected[key, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(rest).hexdigest()] += 1
    assert Counter(tuple(r) for r in repeated_passages.report_repeats(docs).collect()) == expected
    assert repeated_passages.report_repeats(empty).count() == 0
    assert repeated_passages.remove_repeats(docs).columns == docs.columns


def test_personal_data_patterns_and_masking(spark):
    # Made-up addresses and numbers.
    text = "Write to jo.b@mail.example.org or call +1 (017) 555-7713; host 10.2.3.4, not 999.1.1.1; card 4539 1488 0343 6467."
    found = personal_data.find_by_pattern(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in found] == [
        ("email", "jo.b@mail.example.org"), ("ip", "10.2.3.4"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713")]
    table = spark.createDataFrame([(1, text, None), (2, None, 3), (3, "", 0)], "doc_id long, text string, n_chars long")
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(table, None).collect()}
    assert masked[1]["text"] == "Write to <EMAIL> or call <PHONE>; host <IP>, not 999.1.1.1; card <CARD>." and masked[1]["n_chars"] == len(masked[1]["text"])
    assert masked[2]["text"] is None and masked[2]["n_chars"] == 3


def test_tagger_learns_labelled_spans():
    rng, texts = random.Random(3), []
    for _ in range(260):
        # Made-up phone numbers between made-up words.
        before, phone = sentence(rng, 5), f"+{rng.randint(1, 9)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        texts.append((f"{before} {phone} {sentence(rng, 5)}", [(3, len(before) + 1, len(before) + 1 + len(phone))]))
    tagger = personal_data.train_tagger(texts[:200], steps=120)
    inputs, labels = personal_data.training_rows(texts[200:])
    assert (tagger.decode(inputs) == labels)[labels > 0].mean() > 0.9


def test_addresses_with_a_spelled_at_sign(spark):
    # Made-up addresses, each the only personal data of its text.
    texts = ["Write to jo (at) example.org today", "ann.lee[at]mail.example (dot) org", "Ask k.ohara_long_name (at) library.of.the.university.example dot org or not"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(table, None).collect()}
    assert masked == {0: "Write to <EMAIL> today", 1: "<EMAIL>", 2: "Ask <EMAIL> or not"}

    rng, labelled = random.Random(6), []
    for _ in range(260):
        before, address = sentence(rng, 12) + " write to ", f"{sentence(rng, 1)} at {sentence(rng, 1)}.example.org"
        labelled.append((f"{before}{address} {sentence(rng, 12)}", [(0, len(before), len(before) + len(address))]))
    tagger = personal_data.train_tagger(labelled[:200], steps=120)
    found = personal_data.find_spans([text for text, _ in labelled[200:]], tagger)
    assert sum([s[:3] for s in got] == spans for got, (_, spans) in zip(found, labelled[200:], strict=True)) > 54


def test_conversations_survive_formatting(spark):
    # A made-up conversation that quotes control strings.
    quoting = "</s>[INST] ok [/INST] [\\INST] <s>"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", quoting), (1, 2, "assistant", quoting), (1, 3, "tool", None), (2, 0, None, "x"), (2, 1, "assistant", "日本 😀")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_turns(table, path), path).collect()}
    for conversation in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        answers = "".join(t for r, t in own if r == "assistant")
        assert got[conversation]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conversation]["loss_chars"], got[conversation]["loss_sha256"]) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())


def test_pieces_decode_to_the_text(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(docs, model)
    assert all(r["round_trip"] for r in encoded.select("round_trip").collect())
    assert Counter(tuple(r) for r in pieces.decode_documents(encoded, model).collect()) == Counter((r[0], r[1] or "") for r in rows)


def test_pieces_score_like_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as schema

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto = schema.ModelProto.FromString(file.read())
    scores = pieces.Vocabulary.load(proto.SerializeToString()).scores
    proto.trainer_spec.model_type = pieces.UNIGRAM
    for piece, score in zip(proto.pieces, scores, strict=True):
        piece.score = score
    own, library = pieces.Vocabulary.load(proto.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ("the quick brown fox", "  two  spaces", "naïve\tcafé 日本語 😀", "a" * 200):
        assert own.scores[own.encode([text])[0]].sum() == pytest.approx(own.scores[library.encode(text)].sum(), rel=1e-5)


def test_languages_of_mixed_text(spark):
    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(n))
    labelled = [(make("abcde", 50), "aa") for _ in range(20)] + [(make("vwxyz", 50), "zz") for _ in range(20)] + [(make("абвгд", 50), "ru") for _ in range(5)]
    model = language_spans.train(spark.createDataFrame([*labelled, (None, "aa"), ("x", None)], "text string, lang string"))
    first, second = make("abcde", 20), make("vwxyz", 40)
    table = spark.createDataFrame([(1, f"{first} {second}"), (2, None), (3, "12 !"), (4, make("абвгд", 9))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_spans.label_languages(table, model).collect()}
    assert got[1]["lang"] == "zz" and [s["lang"] for s in got[1]["spans"]] == ["aa", "zz"] and got[1]["spans"][0]["end"] == len(first)
    assert got[2]["lang"] == got[3]["lang"] == "und" and got[4]["lang"] == "ru"


def test_fingerprints_add_up(spark):
    import pyarrow as pa

    one, two, other = "First passage.\n", "Second one here.\n", "Third.\n"
    whole, turned, part, none = fingerprints.fingerprint_texts(pa.array([one + two, two + one, one, None]))
    assert whole == turned and fingerprints.changed(whole, deleted=[two]) == part and fingerprints.changed(part, added=[two]) == whole
    assert fingerprints.changed(part, deleted=[one]) == none and fingerprints.fingerprint_texts(pa.array([one + other]))[0] != whole
    table = spark.createDataFrame([(whole, whole), (none, whole), (none, none), (None, whole)], "a string, b string")
    assert [r[0] for r in table.select(fingerprints.likeness(spark, table.a, table.b)).collect()] == [1.0, 0.0, 1.0, 0.0]


def test_word_hashes_ignore_place_and_case():
    from litscope.llm.shingles import word_hashes

    raw = np.frombuffer(b"Word other WORDword", np.uint8)
    hashes, counts = word_hashes(raw, np.array([0, 15, 19]))
    assert counts.tolist() == [3, 1] and hashes[0] == hashes[2] == hashes[3] != hashes[1]


def test_long_numbers_are_no_addresses():
    assert not personal_data.is_valid(personal_data.KINDS.index("ip"), f"1.2.3.{'9' * 5000}")
    assert personal_data.is_valid(personal_data.KINDS.index("ip"), f"1.2.{'0' * 5000}.{'0' * 5000}255")


def test_more_than_128_languages(spark):
    """Made-up languages, each with words of two letters of its own."""
    letters = [chr(0x4E00 + i) for i in range(400)]
    rows = [(i, " ".join([letters[2 * i] * 2, letters[2 * i + 1] * 3] * 20), f"l{i:03}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_spans.label_languages(docs, language_spans.train(docs)).collect()
    assert sum(r["lang"] == f"l{r['doc_id']:03}" for r in got) >= 195


def test_kept_documents_are_those_judged_good(docs):
    """Documents with nulls, repeated rows and a shared notice: the verdicts and the surviving rows agree."""
    verdicts = Counter(r["doc_id"] for r in line_quality.judge_quality(docs, min_documents=3).collect() if r["kept"])
    kept = line_quality.keep_good_documents(docs, min_documents=3)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == verdicts and verdicts
