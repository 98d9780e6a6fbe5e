"""The corpus queries' summary columns against plain restatements, and the whole pipeline, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "the seven quiet rivers of the north carry salt and silver towards a sleeping harbour town"
WORDS = [f"word{n}" for n in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose, junk, a copied text, benchmark passages, and made-up credentials and personal data."""
    rng = random.Random(8)
    prose = [" ".join(rng.choices(WORDS, k=120)) + "." for _ in range(160)]
    junk = [" ".join("#$%&*" * 3 for _ in range(80)) for _ in range(40)]
    odd = [
        f"{prose[0]} {PASSAGE}",
        prose[1],
        f'{prose[2]} api_key = "aB3xY9kQ27" and é AKIA{"Q7" * 9} or deadbeef{"01" * 12}',
        f"{prose[3]} write to ann.lee@example.org or +49 (0)30 1234-567, host 10.0.0.7, card 4111 1111 1111 1111",
        "Seven QUIET rivers",
        "",
        None,
    ]
    return dict(enumerate([*prose, *junk, *odd]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return written(spark, str(tmp_path_factory.mktemp("tables")), texts)


def written(spark, path, texts):
    rows = [(i, text, "en", "made up", None if text is None else len(text)) for i, text in texts.items()]
    labels = [(i, int(i < 160), 0) for i in texts if i < 200]
    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENTS),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b10", PASSAGE), ("b9", PASSAGE.upper()), ("c", "seven quiet rivers"), ("d", None)] if texts else [], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)).encode()).hexdigest()


def checked(spark, query, folder, kinds, find, texts):
    got = {r["doc_id"]: r for r in query(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        spans = [(start, kinds.index(kind), kind, end) for kind, start, end in find(text or "")]
        assert [got[i][f"n_{kind}"] for kind in kinds] == [sum(s[2] == kind for s in spans) for kind in kinds]
        assert got[i]["base_sha256"] == digest(spans)
        assert all(f"{kind}:{start}:{end}" in got[i]["spans"].split(",") for start, _, kind, end in spans)
    return got


def test_secret_columns(spark, folder, texts):
    def find(text):
        assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A)
        yield from (("assign", *m.span()) for m in assign if len(m[2]) >= 6)
        yield from (("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20)
        yield from (("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24)

    got = checked(spark, queries.document_secrets, folder, ["assign", "access", "hex"], find, texts)
    assert [got[202][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [1, 1, 1]


def test_personal_data_columns(spark, folder, texts):
    digits = lambda text: [int(d) for d in re.findall("[0-9]", text)]
    luhn = lambda ds: sum(ds[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in ds[-2::-2])

    def find(text):
        yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
        yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255)
        cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        yield from (("card", *m.span()) for m in cards if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])) % 10 == 0)
        yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15)

    got = checked(spark, queries.document_personal_data, folder, ["email", "ip", "card", "phone"], find, texts)
    assert [got[203][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]


def test_contamination_columns(spark, folder, texts):
    got = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, folder).collect()}
    sha = lambda items: hashlib.sha256(items.encode()).hexdigest()
    length = len(PASSAGE.split())
    assert {i for i, r in got.items() if r["contaminated"]} == {200, 204} and set(got) == set(texts)
    assert (got[200]["n_words"], got[200]["n_hit"], got[200]["n_items"], got[200]["items_sha256"]) == (120 + length, length, 3, sha("b10,b9,c"))
    assert (got[204]["n_words"], got[204]["n_hit"], got[204]["n_items"], got[204]["items_sha256"]) == (3, 3, 1, sha("c"))
    assert got[0]["items_sha256"] == got[206]["items_sha256"] == sha("")


def test_quality_score_columns(spark, folder, texts):
    got = {r["doc_id"]: r for r in queries.document_quality_scores(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([r["predicted"] == (i < 160) for i, r in got.items() if i < 200 and r["held_out"]]) >= 0.9


def test_packed_columns(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, folder).collect()
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["piece"], r["start"], r["length"]) == (0, 0, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)


def test_pipeline_keeps_clean_documents_once(spark, folder, texts):
    docs = queries.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not set(range(160, 200)) & set(left) and 200 not in left and 201 not in left
    assert len(set(range(160)) & set(left)) >= 155 and "example.org" not in left.get(203, "")
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left)


def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, str(tmp_path), {})).count() == 0
