"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from propensa.llm import boundary_bpe, edit_fingerprints, jaccard_join, language_id, packing, passage_dedup, private_data, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_boundary_bpe_equals_the_library(docs, rows, nothing):
    definition = boundary_bpe.definition(boundary_bpe.WORD_FILE)
    library = Tokenizer.from_str(definition)
    wanted = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert Counter(map(tuple, boundary_bpe.round_trip_digests(docs, definition).collect())) == Counter(wanted)
    assert boundary_bpe.encode_documents(nothing, definition).count() == 0


def test_packing_keeps_every_id_once(docs, rows, nothing):
    definition = boundary_bpe.definition(packing.BYTE_FILE)
    library = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(docs.coalesce(1), definition).collect()
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[doc_id].append(np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"))
    assert sum(p.length for p in pieces) == sum(len(i) for own in ids.values() for i in own)
    for p in pieces:
        assert any(len(i) == p.doc_tokens and zlib.crc32(i[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for i in ids[p.doc_id])
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
    assert packing.pack_documents(nothing, definition).count() == 0


def test_best_cuts_are_the_cheapest():
    draw = np.random.default_rng(1)
    for _ in range(50):
        at = np.unique(np.append(draw.integers(1, 60, 25), np.arange(8, 65, 8)))
        cost = draw.integers(0, 9, len(at))
        best = {0: 0}
        for place, penalty in zip(at.tolist(), cost.tolist()):
            best[place] = penalty + min(total + 16 - (place - start) for start, total in best.items() if place - start <= 16)
        cuts = packing.best_cuts(at, cost, 16)
        price = dict(zip(at.tolist(), cost.tolist()))
        assert sum(price[b] + 16 - (b - a) for a, b in zip([0, *cuts], cuts)) == best[int(at[-1])]


def test_languages_of_held_out_documents(spark, sf001, docs, nothing):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").collect()
    assert sum(row.lang == row.lang_pred for row in held) >= 0.98 * len(held)
    by_id = {row.doc_id: row for row in language_id.identify(docs, (("xx", "an ber co du el fi go"), ("yy", "no id here another text"))).collect()}
    assert by_id[16].lang_pred == by_id[17].lang_pred == by_id[18].lang_pred == "und"
    assert language_id.labelled_samples(nothing) == ()
    assert {row.lang_pred for row in language_id.identify(docs, ()).collect()} == {"und"}


def test_languages_of_many_scripts():
    # Invented languages: words of random letters, in scripts of few and of thousands of letters.
    scripts = {"la": (0x61, 26), "el": (0x3B1, 17), "ru": (0x430, 32), "hy": (0x561, 38), "ka": (0x10D0, 33), "ja": (0x4E00, 3000), "zh": (0x4E00, 3000), "ko": (0xAC00, 2000)}
    draw, texts = random.Random(8), {}
    for language, (first, letters) in scripts.items():
        words = ["".join(chr(first + draw.randrange(letters)) for _ in range(draw.randint(1, 5))) for _ in range(800)]
        texts[language] = [" ".join(draw.choices(words, k=n)) for n in (4000, 60, 60, 60)]
    parser = language_id.CrossParser(tuple((language, own[0]) for language, own in texts.items()))
    for language, own in texts.items():
        assert [found for found, _ in parser.predict(own[1:])] == [language] * 3


@pytest.mark.parametrize("first", ["a", "\u4e00"])
def test_phrases_are_the_greedy_ones(first):
    sample, text = "the cat sat on the mat and the hat", "the hat sat on a cat"
    if first != "a":
        draw = random.Random(4)
        sample, text = ("".join(chr(ord(first) + draw.randrange(150)) for _ in range(n)) for n in (3000, 200))
        text += sample[500:540] + sample[70:90]
    parser = language_id.CrossParser((("xx", sample),))
    phrases, phrase = 0, ""
    for letter in text:
        if phrase + letter not in sample:
            phrases, phrase = phrases + 1, ""
        phrase += letter
    assert parser.rates([text])[0, 0] == pytest.approx((phrases + 1) / len(text))


def test_fingerprints_follow_edits(docs, rows, nothing):
    found = edit_fingerprints.compare_with_next(docs).collect()
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: -r[0])
    following = {a[0]: b[1] or "" for a, b in zip(order, order[1:])}
    unique = [i for i, n in Counter(r[0] for r in rows).items() if n == 1 and i is not None and i not in (0, 6)]
    texts, by_id = {r[0]: r[1] or "" for r in rows}, {row.doc_id: row for row in found}
    assert len(found) == len(rows)
    for i in unique:
        assert by_id[i].edited_sha256 == sha(edit_fingerprints.edited(texts[i], following[i])) and by_id[i].n_chars == len(texts[i])
    assert by_id[2].fingerprint == by_id[12].fingerprint
    assert np.mean([by_id[i].near_edited > by_id[i].near_next for i in range(12)]) > 0.9
    assert edit_fingerprints.compare_with_next(nothing).count() == 0


def test_near_copies_by_fingerprint(spark):
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
    prints = edit_fingerprints.as_text(edit_fingerprints.fingerprints([text, text, text.replace("word7 ", "word8 "), text[::-1], ""]))
    links = edit_fingerprints.near_copies(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint string"))
    assert {(row.doc_id, row.first_id) for row in links.collect()} == {(1, 0), (2, 0)}


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copy_groups_equal_brute_force(docs, rows, nothing):
    sets = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    wanted = Counter((i, len(s), smallest[g]) for (i, s), g in zip(sets, group))
    assert Counter(map(tuple, jaccard_join.near_copy_groups(docs).collect())) == wanted
    assert jaccard_join.near_copy_groups(nothing).count() == 0


def test_lengthened_prefixes_share_what_is_asked_for():
    draw = np.random.default_rng(3)
    template = np.sort(draw.integers(0, 1 << 48, 300, dtype=np.uint64))
    counts = draw.integers(16, 5000, len(template))
    demanding = 0
    for _ in range(300):
        common = np.concatenate([draw.choice(template, draw.integers(0, 200), replace=False), draw.integers(0, 1 << 48, draw.integers(20, 300), dtype=np.uint64)])
        a, b = (np.unique(np.concatenate([common, draw.integers(0, 1 << 48, draw.integers(0, len(common) // 8 + 1), dtype=np.uint64)])) for _ in range(2))
        both = np.intersect1d(a, b)
        if 9 * len(both) < 4 * (len(a) + len(b)):
            continue
        (posted_a, length_a, needed_a), (posted_b, length_b, needed_b) = (jaccard_join.prefix(x, template, counts) for x in (a, b))
        assert len(np.intersect1d(posted_a, posted_b))
        assert len(np.intersect1d(a[:length_a], b[:length_b])) >= min(needed_a, needed_b)
        demanding += min(needed_a, needed_b) > 1
    assert demanding > 100


def test_documents_that_share_a_template_only_are_no_group(spark):
    # Made-up texts: half of each is one template; every tenth has a near copy.
    draw = random.Random(6)
    template = [f"t{i}" for i in range(150)]
    texts = [template + [f"w{draw.randrange(10**6)}" for _ in range(150)] for _ in range(200)]
    texts += [words[:-4] + ["and", "so", "it", "ends"] for words in texts[::10]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {row.doc_id: row.component_id for row in jaccard_join.near_copy_groups(docs).collect()}
    assert found == {i: i if i < 200 else 10 * (i - 200) for i in range(220)}


def test_repeated_passages_go_and_all_else_stays(docs, rows, nothing):
    found = passage_dedup.without_repeated_passages(docs)
    assert found.columns == docs.columns
    kept = {(row.doc_id, row.text) for row in found.collect()}
    texts = dict(kept)
    for i in (0, 1, 7, 9, 10):
        assert texts[i] == rows[i][1]
    assert texts[16] is None and texts[17] == ""
    middle = " ".join(rows[14][1].split()[80:110])
    assert sum(middle in text for _, text in kept if text) == 1
    assert {texts[2], texts[12]} == {rows[2][1], ""}
    assert passage_dedup.without_repeated_passages(nothing).count() == 0


def test_short_chunks_that_recur_by_chance_are_no_passage(spark):
    draw = random.Random(3)
    words = ["everywhere", "sometimes", "afterwards", "nevertheless", "underneath", "altogether", "meanwhile", "throughout"]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(100)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [" ".join([*draw.choices(words, k=50), passage, *draw.choices(words, k=50)]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {row.doc_id: row.text for row in passage_dedup.without_repeated_passages(docs).collect()}
    assert all(kept[i] == texts[i] for i in range(100))
    assert sum(passage[60:-60] in text for text in kept.values()) == 1


def test_private_data_base_and_added_spans(spark, nothing):
    # Invented contact data and a made-up secret.
    text = 'Mail a.b@mail.example.com or +1 (212) 555-0188, host 10.0.0.255 not 10.0.0.256, card 4539 1488 0343 6467. token = "0a1b2c3d4e5f60718293" and again 0a1b2c3d4e5f60718293'
    base = private_data.base_spans(text)
    assert [(private_data.KINDS[k], text[a:b]) for k, a, b in base] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (212) 555-0188")]
    weights = private_data.fit([text, "On 3 May 1999 we met 12 people.", "Version 2.0 of 2021"] * 20)
    (known, found), (_, none) = private_data.all_spans([text, "We met 12 people in 1999."], weights)
    assert known == base and set(base) <= set(found) and none == []
    assert private_data.masked(text, found).count("[secret]") == 2
    docs = spark.createDataFrame([(1, text), (2, None), (2, ""), (None, "x")], "doc_id long, text string")
    counts = Counter((row.doc_id, row.n_email, row.n_card, row.base_sha256 == sha("")) for row in private_data.find_private_data(docs, weights).collect())
    assert counts == {(1, 1, 1, False): 1, (2, 0, 0, True): 2, (None, 0, 0, True): 1}
    assert private_data.training_texts(nothing) == []
    assert private_data.all_spans(["call 5"], private_data.fit([])) == [([], [])]


def quality(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts_equal_brute_force(docs, rows, nothing):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = quality_rules.judge(docs)
    assert Counter(map(tuple, judged.select(names).collect())) == Counter((r[0], *quality(r[1])) for r in rows)
    assert judged.where("kept and base_failed").count() == 0
    assert quality_rules.judge(nothing).count() == 0


def test_rare_languages_are_judged(spark):
    # Invented words; junk is a list of words that occur once, or of numbers and symbols.
    draw = random.Random(6)
    usual = lambda kind: " ".join(draw.choices([f"{kind}{chr(97 + i)}" for i in range(24)], k=500))
    texts = [("aa", usual("mo")) for _ in range(25)] + [("bb", usual("ti"))]
    junk = [("aa", " ".join("".join(draw.choices("bcdfg", k=9)) for _ in range(300))), ("bb", " ".join(f"{draw.randrange(10**6)}#%" for _ in range(300)))]
    small = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(texts + junk)], "doc_id long, lang string, text string")
    many = spark.range(100, 30_100).selectExpr("id as doc_id", "'xx' as lang", "'many short texts' as text")
    kept = {row.doc_id: row.kept for row in quality_rules.judge(small.union(many)).where("doc_id < 100").collect()}
    assert kept == {i: i < len(texts) for i in range(len(texts + junk))}


def test_good_documents_are_kept(spark, sf001):
    judged = quality_rules.document_quality(spark, sf001).where("not base_failed").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    share = {row.quality: row.share for row in judged.groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "share").collect()}
    kept = {row.quality: row["count"] for row in judged.where("kept").groupBy("quality").count().collect()}
    assert kept[1] >= 0.98 * share[1] and kept.get(0, 0) <= 0.3 * share.get(0, 0)
