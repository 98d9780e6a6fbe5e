"""Find credentials in texts and tell live-looking ones from copied examples by who holds them.

Every text is scanned for assignments (``token = "..."``), cloud access ids
and long hexadecimal strings. These three kinds are always reported. The
scan also collects other key-shaped strings (provider tokens, signed web
tokens, random-looking strings of mixed characters), which on their own are
mostly noise.

The whole corpus then votes: candidate hashes are aggregated by distinct
owner. A value held by one owner looks live; a value found with several
owners is a copied example or a test vector, also where whole texts were copied. Copies within one owner's
documents do not hide a key. All spans are reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import SPANS, map_batches, stored
from stationflow.operators.joins import lookup_join

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Key-shaped strings: tokens with a provider's prefix, signed web tokens, long strings of mixed characters.
_KEYLIKE = re.compile(
    r"(?:gh[pousr]_|sk_live_|xox[abpr]-|eyJ)[A-Za-z0-9_.-]{16,}|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,100}(?![A-Za-z0-9+/_-])"
)
_MIN_ENTROPY_BITS = 4.0
_BROADCAST_BYTES = 32 << 20


def _random_looking(value: str) -> bool:
    """Upper case, lower case and digits together, spread evenly enough for a generated key."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= _MIN_ENTROPY_BITS


def scan_text(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, secret value)`` of every candidate, by start; kind ``key`` is the uncertain one."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    certain = sorted((start, end) for _, start, end, _ in found)
    starts, reach = [start for start, _ in certain], list(accumulate((end for _, end in certain), max))
    for m in _KEYLIKE.finditer(text):
        before = bisect_left(starts, m.end())
        overlaps = before > 0 and reach[before - 1] > m.start()
        if not overlaps and _random_looking(m[0]):
            found.append(("key", m.start(), m.end(), m[0]))
    order = (*KINDS, "key")
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def _scan(ids, owners, repositories, rows, texts):
    spans, hashes = [], []
    for text in texts:
        found = scan_text(text or "")
        spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end, _ in found])
        hashes.append([hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest() for *_, value in found])
    return ids, owners, repositories, rows, spans, hashes


def find_secrets(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    max_owners: int = 1,
) -> DataFrame:
    """Secrets of every document: the id column, ``spans`` and, per span, ``owners``, ``repositories``, ``live``.

    Spans are ``(kind, start, end)`` in code points, end exclusive, by start.
    A span is live if its value is held by at most ``max_owners`` owners,
    however many repositories and documents of theirs it is in.

    One row comes back per input row, repeated rows included. A null or empty
    text has no spans. A null owner or repository counts as one more, unnamed
    owner or repository. Other columns are ignored, whatever their names.
    """
    rows = documents.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.xxhash64(id_col, text_col).alias("row"),
        F.col(text_col).cast("string").alias("text"),
    )
    schema = {"id": "bigint", "owner": "string", "repository": "string", "row": "bigint", "spans": SPANS, "hashes": "array<string>"}
    found = stored(map_batches(rows, _scan, schema), "secret-candidates")

    holders = found.select("owner", "repository", F.explode("hashes").alias("hash")).na.fill("", ["owner", "repository"])
    ownership = (
        holders.distinct()
        .groupBy("hash", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    places = found.select("row", F.posexplode("hashes").alias("place", "hash")).distinct()
    judged = (
        lookup_join(places, ownership, "hash", max_broadcast_bytes=_BROADCAST_BYTES)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "owners", "repositories"))).alias("votes"))
    )
    voted = found.join(judged, "row", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(
            F.zip_with(
                "spans",
                "votes",
                lambda span, vote: F.struct(
                    span["kind"].alias("kind"),
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                    vote["owners"].alias("owners"),
                    vote["repositories"].alias("repositories"),
                    (vote["owners"] <= max_owners).alias("live"),
                ),
            ),
            F.expr("array()"),
        ).alias("found"),
    )
    return voted.select(
        id_col,
        F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
        F.transform("found", lambda s: s["owners"]).alias("owners"),
        F.transform("found", lambda s: s["repositories"]).alias("repositories"),
        F.transform("found", lambda s: s["live"]).alias("live"),
    )
