"""Metadata and plain-text records derived from WARC responses."""

from __future__ import annotations

import bisect
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNSEEN = ("script", "style", "template", "noscript")  # elements whose content is no text
_BLOCKS = frozenset("p div br h1 h2 h3 h4 h5 h6 li ul ol tr table article section nav header footer title blockquote pre".split())
_CLOSED = re.compile(rf"</({'|'.join(_UNSEEN)})\s*>", re.IGNORECASE)
_NAME = re.compile(r"</?([a-z][a-z0-9]*)", re.IGNORECASE)
_TITLE_END = re.compile(r"</title", re.IGNORECASE)
_HREF = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.IGNORECASE)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)

_RECORDS = ("record_type string, record_id string, refers_to string, target_uri string, date string,"
            " source_digest string, content_type string, block_digest string, content string, record binary")


def fields(block: bytes) -> tuple[str, dict[str, str | list[str]]]:
    """First line and named fields of a header; a repeated name has the list of its values."""
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    found: dict[str, list[str]] = {}
    for name, _, value in (x.partition(":") for x in lines):
        if name.strip():
            found.setdefault(name.strip().lower(), []).append(value.strip())
    return first, {k: v if len(v) > 1 else v[0] for k, v in found.items()}


def _last(value: str | list[str]) -> str:
    return value if isinstance(value, str) else value[-1]


def parse_response(record: bytes) -> tuple[dict[str, str], str, dict[str, str | list[str]], bytes] | None:
    """WARC fields, HTTP status line, HTTP fields and payload; None for other records."""
    head, _, block = record.partition(b"\r\n\r\n")
    version, named = fields(head)
    warc = {k: _last(v) for k, v in named.items()}
    if not version.startswith("WARC/") or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return None
    if warc.get("content-length", "").isdigit():
        block = block[:int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return (warc, *fields(http), payload)


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text of a page, one line for each block, its title and its links.

    One pass from tag to tag. Comments and scripts that never end count as
    single tags; a last tag that never ends is text.
    """
    ends: dict[str, list[int]] = {name: [] for name in _UNSEEN}
    for found in _CLOSED.finditer(page):
        ends[found[1].lower()].append(found.end())
    last_comment = page.rfind("-->")
    parts, links, title, at = [], [], None, 0
    while (tag := page.find("<", at)) >= 0:
        parts.append(page[at:tag])
        if page.startswith("<!--", tag) and tag + 4 <= last_comment:
            parts.append(" ")
            at = page.index("-->", tag + 4) + 3
            continue
        named = _NAME.match(page, tag)
        name = named[1].lower() if named else ""
        opens = named is not None and page[tag + 1] != "/"
        if opens and name in ends:
            after = bisect.bisect(ends[name], tag)
            if after < len(ends[name]):
                parts.append(" ")
                at = ends[name][after]
                continue
        if not named and page[tag + 1:tag + 2] not in ("!", "/", "?"):
            parts.append("<")
            at = tag + 1
            continue
        end = page.find(">", tag)
        if end < 0:
            at = tag
            break
        at = end + 1
        if name in _BLOCKS:
            parts.append("\n")
        if opens and name == "a" and (link := _HREF.search(page, tag, end)):
            links.append(html.unescape(link[1]))
        if opens and name == "title" and title is None:
            close = _TITLE_END.search(page, at)
            title = html.unescape(" ".join(page[at:close.start()].split())) if close else ""
    parts.append(page[at:])
    lines = (" ".join(x.split()) for x in html.unescape("".join(parts)).split("\n"))
    return "\n".join(x for x in lines if x), title or None, links


def derive(warc: dict[str, str], status: str, http: dict[str, str | list[str]], payload: bytes) -> Iterator[dict]:
    """The metadata and the conversion record of a response."""
    source = warc["warc-record-id"]
    digest = warc.get("warc-payload-digest") or "sha256:" + hashlib.sha256(payload).hexdigest()
    named = _CHARSET.search(_last(http.get("content-type", "")))
    try:
        page = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    text, title, links = read_page(page)
    about = json.dumps({"status": status, "headers": http, "payload-digest": digest, "title": title, "links": links},
                       ensure_ascii=False)
    for kind, content_type, content in (("metadata", "application/json", about),
                                        ("conversion", "text/plain", text)):
        block = content.encode("utf-8", "replace")
        out = {"record_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source)}>",
               "refers_to": source, "target_uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
               "source_digest": digest, "content_type": content_type,
               "block_digest": "sha256:" + hashlib.sha256(block).hexdigest(), "content": block.decode()}
        head = {"WARC-Type": kind, "WARC-Record-ID": out["record_id"], "WARC-Refers-To": source,
                "WARC-Target-URI": out["target_uri"], "WARC-Date": out["date"],
                "WARC-Source-Payload-Digest": digest, "WARC-Block-Digest": out["block_digest"],
                "Content-Type": content_type, "Content-Length": str(len(block))}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
        yield out | {"record": f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"}


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 200):
            parsed = map(parse_response, (x or b"" for x in batch["record"].slice(begin, 200).to_pylist()))
            rows = [row for x in parsed if x for row in derive(*x)]
            if rows:
                schema = pa.schema([(k, pa.binary() if k == "record" else pa.string()) for k in rows[0]])
                yield pa.RecordBatch.from_pylist(rows, schema)


def build_derivatives(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """A metadata and a conversion record for every WARC response.

    ``record`` holds one whole record. Both derivatives name the response in
    WARC-Refers-To and keep its target, date and payload digest; the metadata
    record also keeps the HTTP status and headers, a list where one repeats. Their own ids depend on the
    response's id alone, so a repeated job gives the same ones. The result has
    these as columns, and each whole record in ``record``.

    Nulls, broken records and records of other types yield nothing. Without a
    payload the text is empty.
    """
    return responses.select(F.col(record_col).cast("binary").alias("record")).mapInArrow(_derive, _RECORDS)
