"""Derivatives of web-archive responses: linked metadata and plain-text records.

Each response gives a ``metadata`` record (title, language, links, text digest)
and a ``conversion`` record (the plain text of the page). Both refer to the
response and keep its URI, date, source headers and payload digest. Record ids
are derived from the response's id, so a repeated run makes equal records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import text_slices

_OPENING = re.compile(r"<(?:(!--)|(/?[a-z][^\s/>]*)|[!/])", re.I)
_BLOCKS = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 section article nav header footer pre blockquote main body".split())
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "title")}
_LANGUAGE = re.compile(r"\slang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"[\s\"'/]href\s*=\s*([\"']?)", re.I)
_WORD = re.compile(r"[^\s>]+")

COLUMNS = ("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "payload_digest", "block_digest",
           "content_type", "source_headers", "block", "record")


def marks(page: str) -> Iterator[tuple[str, int, int]]:
    """Name, start and end of each tag, in one pass over the page.

    Comments and declarations have no name. A script, style, template, noscript
    or title is one mark up to its closing tag; without a closing tag, only its
    opening tag is marked. A tag that never ends is text, as all after it.
    """
    at, unclosed = 0, set()
    while opening := _OPENING.search(page, at):
        start, name = opening.start(), (opening[2] or "").lower()
        at = page.find(">", start) + 1
        if not at:
            return
        if opening[1] and "--" not in unclosed:
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else at
            if end < 0:
                unclosed.add("--")
        elif name in _RAW and name not in unclosed:
            closing = _RAW[name].search(page, at)
            if closing:
                at = closing.end()
            else:
                unclosed.add(name)
        yield name, start, at


def plain_text(page: str, found: list[tuple[str, int, int]] | None = None) -> str:
    """The visible text of a page: a line for each block, single spaces, character references resolved."""
    found = list(marks(page)) if found is None else found
    heads = sum(name == "/head" for name, _, _ in found)
    out, at, hidden = [], 0, False
    for name, start, end in found:
        if not hidden:
            out.append(page[at:start])
            if name.strip("/") in _BLOCKS:
                out.append("\n")
            elif not name or name in _RAW:
                out.append(" ")
        if name == "/head":
            heads, hidden = heads - 1, False
        elif name == "head":
            hidden = heads > 0
        at = end
    text = html.unescape("".join(out) + page[at:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def _link(page: str, start: int, end: int) -> str:
    """Where the tag ``page[start:end]`` leads; a quoted address may hold ``>``."""
    found = _LINK.search(page, start, end)
    if not found:
        return ""
    close = page.find(found[1], found.end()) if found[1] else -1
    if close >= 0:
        return page[found.end():close]
    word = _WORD.match(page, found.end(), end)
    return word[0] if word else ""


def digest(block: str) -> str:
    """The labelled SHA-1 that archives use, in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


def _line(text: str) -> str:
    return " ".join(text.split())


def derive(record_id: str, uri: str, date: str, headers: str, body: str, payload_digest: str = "") -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``COLUMNS``."""
    found = list(marks(body))
    source, text = payload_digest or digest(body), plain_text(body, found)
    title = next((body[a:b] for name, a, b in found if name == "title"), "")
    title = title[title.find(">") + 1:title.rfind("<")]
    language = next((m[1] for name, a, b in found if name == "html" and (m := _LANGUAGE.search(body, a, b))), "")
    links = dict.fromkeys(_line(html.unescape(_link(body, a, b))) for name, a, b in found if name == "a")
    fields = [("title", _line(html.unescape(title))), ("language", language.lower()),
              ("text-digest", digest(text)), *(("outlink", link) for link in links if link)]
    blocks = (("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
              ("conversion", "text/plain; charset=utf-8", text))
    out = []
    for kind, content, block in blocks:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_id + ' ' + kind)}>"
        head = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id), ("WARC-Target-URI", _line(uri)),
                ("WARC-Date", date), ("WARC-Source-Payload-Digest", source), ("WARC-Block-Digest", digest(block)),
                *(("WARC-Source-Header", h) for h in map(_line, headers.splitlines()) if h),
                ("Content-Type", content), ("Content-Length", len(block.encode()))]
        record = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + f"\r\n{block}\r\n\r\n"
        out.append((own, kind, record_id, uri, date, source, digest(block), content, headers, block, record))
    return out


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two rows (``COLUMNS``) for each of ``responses (record_id, target_uri, warc_date, http_headers, body)``.

    ``record`` is the whole record as written to an archive file. Null fields
    count as empty; an empty body gives an empty conversion record. Repeated
    responses give repeated records. A column ``payload_digest`` of the responses
    is kept as the source digest, since archives hash the bytes that were sent;
    where it is missing or null, the digest is that of the body in UTF-8. Other
    columns are kept beside the new ones, unless they have the same name.
    """
    own = ["record_id", "target_uri", "warc_date", "http_headers", "body"]
    own += ["payload_digest"] * ("payload_digest" in responses.columns)
    rest = [f for f in responses.schema if f.name not in (*own, *COLUMNS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            rows = [r for fields in zip(*(batch.column(c).to_pylist() for c in own)) for r in derive(*(x or "" for x in fields))]
            twice = pa.array([k // 2 for k in range(2 * len(batch))], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name).take(twice) for f in rest), *(pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * len(COLUMNS)))],
                [*(f.name for f in rest), *COLUMNS])

    kind = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"{c} string" for c in COLUMNS)])
    return responses.select(*(f.name for f in rest), *own).mapInArrow(run, kind)
