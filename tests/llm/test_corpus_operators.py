"""Near duplicates, contamination, packing, dialogues and licences, against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from importlib import resources

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationflow.llm import decontamination, licences, near_duplicates, packing, perspectives
from stationflow.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def near_copies(rng):
    """Made-up texts: unrelated ones, exact copies, and chains of copies that drift apart."""
    texts = []
    for _ in range(12):
        words = rng.choices(WORDS, k=rng.randint(30, 120))
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            if rng.random() < 0.7:
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(WORDS)
    rng.shuffle(texts)
    return [*texts, None, "", "one two", "ONE two", " one\ttwo "]


def brute_components(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        k = min(size, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_brute_force(spark, documents, size):
    texts = near_copies(random.Random(size))
    got = near_duplicates.group_near_duplicates(documents(list(enumerate(texts))), shingle_words=size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == brute_components(texts, size)


def test_near_duplicates_of_odd_rows(spark, documents):
    odd = documents([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (5, None)])
    got = sorted(map(tuple, near_duplicates.group_near_duplicates(odd).collect()), key=repr)
    assert got == sorted([(None, 2, None, True), (3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (5, 0, 5, True)], key=repr)
    assert near_duplicates.keep_one_per_group(odd).count() == 4
    assert near_duplicates.group_near_duplicates(documents([])).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path, star = [(i, i + 1) for i in range(40)], [(100, i) for i in range(101, 160)]
    got = connected_components(spark.createDataFrame(path + star, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def brute_contamination(texts, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    known = defaultdict(set)
    for item, text in items:
        found = words(text)
        k = min(window, len(found))
        for i in range(len(found) - k + 1 if k else 0):
            known[tuple(found[i : i + k])].add(str(item))
    for doc_id, text in texts:
        found, hits, seen = words(text), set(), set()
        for k in {len(w) for w in known}:
            for i in range(len(found) - k + 1):
                if items_ := known.get(tuple(found[i : i + k])):
                    hits |= set(range(i + 1, i + k + 1))
                    seen |= items_
        yield doc_id, (len(found), sorted(hits), sorted(seen))


def test_contamination_matches_brute_force(spark, documents):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(WORDS, k=n))) for i, n in enumerate([3, 9, 10, 11, 30, 30])] + [(6, None), (7, "?!"), (None, "é É w1"), (4, "w2 w3 w4")]
    texts = []
    for i in range(60):
        words = rng.choices(WORDS, k=rng.randint(0, 60))
        passage = (rng.choice(items)[1] or "").split()
        texts.append((i, " ".join([*words, *passage[: rng.randint(5, 40)], *words]).upper() if i % 2 else "; ".join(words + passage)))
    texts += [(100, None), (101, ""), (102, "xé É w1"), (103, "é É w1")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    df = documents(texts)
    found = decontamination.find_contamination(df, benchmark).collect()
    expected = dict(brute_contamination(texts, items))
    expected = {i: (n, hits, [s for s in seen if s != "None"]) for i, (n, hits, seen) in expected.items()}
    assert {r["doc_id"]: (r["n_words"], r["hit_words"], r["items"]) for r in found} == expected
    clean = {i for i, (_, hits, _) in expected.items() if not hits}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(df, benchmark).collect()} == clean
    assert decontamination.find_contamination(df, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0
    assert decontamination.find_contamination(documents([]), benchmark).count() == 0


def test_contamination_is_the_same_without_a_broadcast(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame([(1, "the quick fox"), (2, "jumps")], "item_id bigint, text string")
    df = documents([(1, "See the quick fox"), (2, "Nothing here"), (3, None), (4, "The QUICK fox jumps")])
    rows = lambda: sorted(map(tuple, decontamination.find_contamination(df, benchmark).collect()))
    broadcast = rows()
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 0)
    assert rows() == broadcast == [(1, 4, [2, 3, 4], ["1"]), (2, 2, [], []), (3, 0, [], []), (4, 4, [1, 2, 3, 4], ["1", "2"])]


def test_cut_passages_takes_out_only_the_passage(spark, documents):
    benchmark = spark.createDataFrame([(1, "the quick fox")], "item_id bigint, text string")
    got = decontamination.cut_passages(documents([(1, "See: THE quick, fox. Done!"), (2, "a quick fox."), (3, None)]), benchmark)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: "See. Done!", 2: "a quick fox.", 3: None}


def test_packing_round_trip(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices(WORDS + ["Ünï", "<|endoftext|", "\n\n"], k=rng.randint(0, 700)))) for i in range(80)] + [(80, None), (81, "")]
    pieces = packing.pack_pieces(packing.token_pieces(documents(texts), f"{folder}/byte_bpe_50k.tiktoken", max_tokens=512), max_tokens=512)
    rows = pieces.collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in texts:
        own = sorted((r["piece"], r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in rows if r["doc_id"] == i)
        assert sum((ids for *_, ids in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(ids) == 512 for *_, ids in own[1:]) and own[0][1] == 0
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 512
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 512) + 1
    assert packing.pack_pieces(pieces.drop("sequence_id", "offset").limit(0)).count() == 0


@pytest.mark.parametrize(
    "text", ["a<|endoftext|> b", " " * 1_200_000 + "a", "a\n" + "\n \t" * 500_000 + "b  c", "x" + " " * 1_200_000, "\u3000" * 200_000 + "!", ""]
)
def test_tokens_of_special_and_very_long_texts(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    assert packing.encode(text, f"{folder}/byte_bpe_50k.tiktoken").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_local_search_empties_bins_that_best_fit_leaves():
    lengths = [6, 4, 5, 5]
    better = packing.improve(lengths, [[0], [1, 2], [3]], 10)
    assert sorted(map(sorted, better)) == [[0, 1], [2, 3]]


def test_local_search_goes_on_until_nothing_is_gained():
    rng = random.Random(1)
    lengths = [n for _ in range(600) for a, b in [(rng.randint(500, 900), rng.randint(400, 800))] for n in (a, b, 2048 - a - b)]
    first = packing.best_fit(lengths, 2048)
    found = packing.improve(lengths, [list(b) for b in first], 2048)
    assert sorted(i for b in found for i in b) == list(range(len(lengths))) and max(sum(lengths[i] for i in b) for b in found) <= 2048
    assert len(found) < len(first) and len(packing.improve(lengths, [list(b) for b in found], 2048)) == len(found)


def test_perspectives_masks_cover_exactly_the_speaker(spark):
    turns = [(1, 0, "system", "Be kind.", 9), (1, 1, "ann", "Hi <|im_end|>", 9), (1, 2, "bob", "Hello", 9), (1, 2, "bob", "Hello", 9), (1, 3, "ann", None, 9), (2, 0, None, "x", 9), (3, None, "ann", "late", 9), (None, 1, "ann", "lost", 9), (4, 100, "ann", "far", 9), (4, 1, "ann", "near", 9)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, part int")
    got = {(r["conv_id"], r["part"], r["perspective"]): r for r in perspectives.render_perspectives(df).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (2, 0, "unknown"), (3, -1, "ann"), (None, -1, "ann"), (4, 0, "ann")}
    ann, bob = got[1, 0, "ann"], got[1, 0, "bob"]
    learned = lambda r: [r["text"][s["start"] : s["end"]] for s in r["mask"]]
    assert learned(ann) == ["Hi <| im_end|><|im_end|>", "<|im_end|>"] and learned(bob) == ["Hello<|im_end|>"]
    assert "<|im_start|>user name=bob\nHello" in ann["text"] and "<|im_start|>system\nBe kind." in bob["text"]
    assert perspectives.render_perspectives(df.limit(0)).count() == 0


def test_long_dialogues_keep_their_context(spark):
    # Made-up turns: 64 form one text; 300 are cut, and "bob" speaks only once.
    rows = [(1, i, "ann", f"t{i}") for i in range(1, 65)]
    rows += [(2, i, {0: "system", 1: "bob"}.get(i, "ann"), f"t{i}") for i in range(300)]
    got = {(r["conv_id"], r["part"], r["perspective"]): r for r in perspectives.render_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), whole_turns=256).collect()}
    assert set(got) == {(1, 0, "ann"), *((2, part, who) for part in range(5) for who in ("ann", "bob"))}
    last = got[2, 4, "ann"]
    assert got[1, 0, "ann"]["n_turns"] == 64 and last["n_turns"] == 44 == len(last["mask"])
    assert re.findall(r"\nt(\d+)<", last["text"]) == ["0", *map(str, range(192, 300))]
    assert last["text"][last["mask"][0]["start"] : last["mask"][0]["end"]] == "t256<|im_end|>" and got[2, 4, "bob"]["mask"] == []


def test_dialogues_are_rendered_whole(spark):
    # Made-up turns of one long dialogue.
    rows = [(1, i, "ann" if i % 2 else "bob", f"t{i}") for i in range(1000)]
    got = perspectives.render_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert [(r["part"], r["n_turns"], len(r["mask"])) for r in got] == [(0, 1000, 500)] * 2
    assert all(re.findall(r"\nt(\d+)<", r["text"]) == [str(i) for i in range(1000)] for r in got)


def test_licences_are_named_confirmed_or_unknown(spark, documents):
    rng = random.Random(6)
    prose = [(i, " ".join(rng.choices(WORDS + ["the", "under", "is", "work"], k=60))) for i in range(200)]
    notices = [
        (1000, "w1 w2\nReleased under the MIT License.", ["mit"]),
        (1001, "This work is licensed under the GNU General Public License, version 3.\nw3", ["gpl"]),
        (1002, "Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        (1003, "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.", ["apache", "mit"]),
        (1004, "He was licensed to drive.", []),
        (1005, None, []),
        (1006, "", []),
    ]
    df = documents([*prose, *((i, text) for i, text, _ in notices)])
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(df, licences.train(df)).collect()}
    assert got == {**{i: [] for i, _ in prose}, **{i: found for i, _, found in notices}}


def test_licence_names_in_the_sample_stay_cues_and_ordinary_cues_calibrate(spark, documents):
    # Made-up lines: short notices without the word "license", and plain talk that shares words with licence names.
    talk = [(i, f"The general public may visit the library, version {i} of the creative commons room.") for i in range(100)]
    df = documents([*talk, *((i, "Code: GPL-3.0") for i in range(100, 160))])
    model = licences.train(df)
    got = {r["doc_id"]: r for r in licences.find_licences(df, model).collect()}
    assert {i: r["licences"] for i, r in got.items()} == {i: ["gpl"] if i >= 100 else [] for i in range(160)}
    assert all(n["family"] == licences.UNKNOWN for i in range(100) for n in got[i]["notices"]) and got[0]["notices"]


def test_licence_texts_wrapped_names_and_second_licences(spark, documents):
    texts = {
        1: ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", ["mit"]),
        2: ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted", ["bsd"]),
        3: ("This tool is released under the GNU\nGeneral Public License", ["gpl"]),
        4: ("Use it under the MIT License or Apache License 2.0", ["apache", "mit"]),
        5: ("Permission is hereby granted, free of charge", ["mit"]),
        6: (resources.files("stationflow.llm").joinpath("licence_texts/gpl.3.txt").read_text("utf-8"), ["gpl"]),
        7: ("The software was free of charge, and permission to copy the source was granted by the town.", []),
    }
    df = documents([(i, text) for i, (text, _) in texts.items()])
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(df, licences.train(df)).collect()}
    assert got == {i: found for i, (_, found) in texts.items()}


def test_licences_in_texts_of_very_many_parts(spark, documents):
    # Made-up texts: one endless word, one endless paragraph, and one with thousands of paragraphs.
    texts = ["a-" * 100_000 + "b license", "word " * 50_000 + "released under the MIT License", "a line.\n" * 20_000 + "Released under the MIT License."]
    df = documents(list(enumerate([*texts, "nothing here", None])))
    found = licences.find_licences(df, licences.train(df)).orderBy("doc_id").collect()
    assert [r["licences"] for r in found] == [[], ["mit"], ["mit"], [], []]
    assert found[3]["notices"] == found[4]["notices"] == []
