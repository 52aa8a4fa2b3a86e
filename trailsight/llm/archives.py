"""Web pages as WARC archives: writing them, and an index that is safe against record marks in payloads.

An archive is read in parts by many tasks, and a part can begin anywhere. Every place that holds the record
mark may start a record, or may be text inside a page. Each such candidate names its successor: the place
where it ends by its own length. Only candidates that a chain of successors reaches from the start of the
file are records. Tasks follow the chains within their part and emit where they leave it; pointer jumping
then joins the parts, twice as many with each round.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailsight.session import cut_lineage

MARK = "WARC/1.1\r\n"
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CANDIDATES = (
    "file string, part bigint, at bigint, next bigint, leaves bigint, total bigint, kind string, record string, "
    "refers string, digest string, payload_at bigint, payload_bytes bigint, whole boolean"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits make four characters."""
    hexadecimal = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0,
                   fetched: Column | None = None) -> None:
    """Write a WARC record for each row of ``pages`` into new archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is stored, and the
    others become revisit records that refer to it. A null payload is empty; rows without an id, and repeated rows
    of the smallest, are stored. ``fetched`` is the time at which a page was fetched; without one, records bear the time of writing.
    """
    now = F.current_timestamp()
    keyed = pages.select(
        F.to_utc_timestamp(now if fetched is None else F.coalesce(fetched, now), F.current_timezone()).alias("fetched"),
        F.col(id_col).alias("id"), F.coalesce(F.regexp_replace(url_col, r"[\x00-\x20\x7f]", "%20"), F.lit("")).alias("url"),
        F.coalesce(html_col, F.lit("")).alias("html"),
    ).withColumn("digest", base32_sha1(F.col("html")))
    narrow = keyed.where(F.octet_length("html") >= least_bytes).select("id", "digest")
    first = narrow.groupBy("digest").agg(F.min("id").alias("first"))
    again = cut_lineage(narrow.join(first, "digest").where("id > first").distinct(), "revisits")

    body = F.concat(F.lit(HTTP), F.when(F.col("first").isNull(), F.col("html")).otherwise(""))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("first").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name("id"), F.lit("<urn:page:>"))),
        F.date_format("fetched", "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Refers-To: "), name("first")),
        F.when(F.col("first").isNotNull(), f"WARC-Profile: {SAME_PAYLOAD}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    keyed.join(again, ["id", "digest"], "left").select(F.concat(F.lit(MARK), head, F.lit(END), body)).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between record marks, in the order of each part."""
    return spark.read.option("lineSep", MARK).text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"))


def _parse(piece: bytes) -> tuple:
    """(bytes to the next record's text, kind, record, refers, digest, payload start, payload bytes, whole), if a record's."""
    head, found, rest = piece.partition(b"\r\n\r\n")
    lines = (line.partition(b":") for line in head.split(b"\r\n")) if found else ()
    fields = {key.strip().lower(): value.strip() for key, _, value in lines}  # names of any case, as the format allows
    length = fields.get(b"content-length", b"")
    if not length.isdigit() or b"warc-type" not in fields:
        return (None,) * 7 + (False,)
    http = rest.find(b"\r\n\r\n") + 4
    at, size = len(head) + 4 + http, int(length) - http
    whole = len(piece) >= at + size
    name = lambda key: fields.get(key, b"").decode("utf-8", "replace").removeprefix("<urn:page:").removesuffix(">") or None
    kind = fields[b"warc-type"].decode("utf-8", "replace")
    digest = fields.get(b"warc-payload-digest", b"").decode("utf-8", "replace").removeprefix("sha1:")
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(piece[at : at + size]).digest()).decode() if whole else None
    return len(head) + 4 + int(length) + len(END) + len(MARK), kind, name(b"warc-record-id"), name(b"warc-refers-to"), digest, at, size, whole


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("part", "at", "next", "leaves", "total")),
                        *((c, pa.string()) for c in ("kind", "record", "refers", "digest")),
                        ("payload_at", pa.int64()), ("payload_bytes", pa.int64()), ("whole", pa.bool_())])

    def flush(part: tuple, rows: list[tuple], total: int) -> pa.RecordBatch:
        # from the back: where does the chain that starts here leave this part?
        leaves: dict[int, int | None] = {}
        for at, (step, *_) in reversed(rows):
            to = None if step is None else at + step
            leaves[at] = to if to is None or to >= total else leaves.get(to)
        out = [(*part, at, None if x[0] is None else at + x[0], leaves[at], total, *x[1:]) for at, x in rows]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    part, rows, at = None, [], 0
    for batch in batches:
        for piece, *here in zip(batch.column("value").cast(pa.binary()).to_pylist(), batch.column("file").to_pylist(), batch.column("part").to_pylist()):
            if tuple(here) != part:
                if rows:
                    yield flush(part, rows, at)
                part, rows, at = tuple(here), [], 0
            rows.append((at, _parse(piece)))
            at += len(piece) + len(MARK)
    if rows:
        yield flush(part, rows, at)


def _reached(part: pd.DataFrame) -> pd.DataFrame:
    """Of one part's candidates, those on the chain from where the file's chain enters it; owner: the record a piece is in."""
    part = part.sort_values("at")
    expected, owner, owners, real = None, None, [], []
    for at, to, entry in zip(part["at"].tolist(), part["next"].tolist(), part["entry"].tolist()):
        real.append(bool(entry) or at == expected)
        if real[-1]:
            expected, owner = to, at
        owners.append(owner)
    return pd.DataFrame({"file": part["file"], "part": part["part"], "at": part["at"], "real": real, "owner": pd.array(owners, "Int64")})


def chain_entries(candidates: DataFrame) -> DataFrame:
    """(file, at) of every candidate at which the chain from the start of a file enters a part.

    ``candidates`` have file, at and leaves, in bytes from the start of the file.
    """
    start = candidates.where(F.col("at") == len(MARK)).select("file", "at")
    doors = candidates.select("file", F.col("leaves").alias("at")).where("at is not null").unionByName(start).distinct()
    jumps = cut_lineage(candidates.join(doors, ["file", "at"]).where("leaves is not null").select("file", "at", F.col("leaves").alias("to")), "jumps")
    reached, known = cut_lineage(start, "reached"), -1
    while (n := reached.count()) > known:
        known = n
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = cut_lineage(reached.unionByName(onward).distinct(), "reached")
        second = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = cut_lineage(jumps.join(second, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "jumps")
    return reached


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record under ``path``: file, record_at (byte), kind, record, refers, digest, payload_bytes.

    Digest and length of a response are those of the payload as read, also where it holds record marks; a
    revisit's digest is that in its header. Text that isn't on the chain from the file's start is no record.
    """
    found = cut_lineage(_pieces(spark, path).mapInArrow(_candidates, CANDIDATES), "record-candidates")
    parts = found.groupBy("file", "part").agg(F.first("total").alias("total"))  # a row for each part of a file
    places = parts.select("file", "part", (F.sum("total").over(Window.partitionBy("file").orderBy("part")) - F.col("total")).alias("base"))
    found = found.join(places, ["file", "part"]).withColumns({c: F.col(c) + F.col("base") for c in ("at", "next", "leaves")})
    entries = chain_entries(found).withColumn("entry", F.lit(True))
    marked = (
        found.select("file", "part", "at", "next").join(entries, ["file", "at"], "left").fillna({"entry": False})
        .groupBy("file", "part").applyInPandas(_reached, "file string, part bigint, at bigint, real boolean, owner bigint")
    )
    marked = cut_lineage(marked, "record-marks")
    records = found.join(marked.where("real").select("file", "at"), ["file", "at"])
    columns = ["file", (F.col("at") - len(MARK)).alias("record_at"), "kind", "record", "refers", "digest", "payload_bytes"]
    broken = cut_lineage(records.where("kind = 'response' and not whole").select("file", "at", "kind", "record", "refers", "payload_at", "payload_bytes"), "split-records")
    whole = records.where("kind != 'response' or whole").select(*columns)
    return whole if broken.isEmpty() else whole.unionByName(_rejoin(spark, path, marked, places, broken).select(*columns))


def _rejoin(spark: SparkSession, path: str, marked: DataFrame, places: DataFrame, broken: DataFrame) -> DataFrame:
    """Digests of the records whose payload holds record marks, from all their pieces."""
    # pieces before the first record of a part belong to the last record of the parts before it
    last = marked.groupBy("file", "part").agg(F.max("owner").alias("last"))
    earlier = last.select("file", "part", F.max("last").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    owned = marked.join(earlier, ["file", "part"]).select("file", "part", F.col("at").alias("piece_at"), F.coalesce("owner", "carried").alias("at"))
    wanted = owned.join(broken.select("file", "at"), ["file", "at"]).join(places, ["file", "part"]).withColumn("local", F.col("piece_at") - F.col("base"))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, 0
        for batch in batches:
            local = []
            for piece, *here in zip(batch.column("value").cast(pa.binary()).to_pylist(), batch.column("file").to_pylist(), batch.column("part").to_pylist()):
                part, at = (part, at) if here == part else (here, 0)
                local.append(at)
                at += len(piece) + len(MARK)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(local, pa.int64())], names=[*batch.schema.names, "local"])

    pieces = _pieces(spark, path).mapInArrow(number, "value string, file string, part bigint, local bigint")
    joined = pieces.join(wanted, ["file", "part", "local"]).groupBy("file", "at").agg(F.sort_array(F.collect_list(F.struct("piece_at", "value"))).alias("pieces"))
    text = F.encode(F.array_join(F.col("pieces.value"), MARK), "UTF-8")
    payload = F.substr(text, (F.col("payload_at") + 1).cast("int"), F.col("payload_bytes").cast("int"))
    return joined.join(broken, ["file", "at"]).withColumn("digest", base32_sha1(payload))
