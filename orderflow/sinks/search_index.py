"""Create-only document writes to a search engine's bulk API.

Each executor sends its partition's documents in bulk requests of ``create``
actions keyed by order id. ``create`` never replaces a stored document, so an id
that already exists answers 409, which counts as success: the first document of
an order stays, and a replayed micro-batch changes nothing. Other failures are
retried with backoff and then raised, which fails the task and lets Spark retry
it.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from orderflow.operators.documents import INDEX_MAPPING

DEFAULT_BATCH_DOCS = 1000
DEFAULT_RETRIES = 5
# Bulk item statuses that mean the document is stored: created, or already there.
STORED_STATUSES = (200, 201, 409)


def bulk_create_body(docs: Iterable[tuple[str, str]], index: str) -> bytes:
    """The NDJSON body of a bulk request that creates ``(id, json)`` documents."""
    lines = []
    for doc_id, doc in docs:
        lines.append(json.dumps({"create": {"_index": index, "_id": doc_id}}, ensure_ascii=False))
        lines.append(doc)
    return ("\n".join(lines) + "\n").encode("utf-8")


def failed_items(response: dict) -> list[dict]:
    """Bulk items that did not end with the document stored."""
    failures = []
    for item in response.get("items", []):
        result = next(iter(item.values()))
        if result.get("status") not in STORED_STATUSES:
            failures.append(result)
    return failures


def _post(url: str, body: bytes, timeout: float) -> dict:
    request = urllib.request.Request(
        url, data=body, method="POST", headers={"Content-Type": "application/x-ndjson"}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def _chunks(rows: Iterator, size: int) -> Iterator[list]:
    chunk = []
    for row in rows:
        chunk.append((row["doc_id"], row["doc"]))
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_partition(
    rows: Iterator,
    base_url: str,
    index: str,
    batch_docs: int = DEFAULT_BATCH_DOCS,
    retries: int = DEFAULT_RETRIES,
    timeout: float = 30.0,
) -> None:
    """Creates the documents of one partition, ``batch_docs`` per request."""
    url = base_url.rstrip("/") + "/_bulk"
    for chunk in _chunks(rows, batch_docs):
        pending = chunk
        for attempt in range(retries + 1):
            try:
                response = _post(url, bulk_create_body(pending, index), timeout)
            except (urllib.error.URLError, TimeoutError):
                if attempt == retries:
                    raise
                time.sleep(min(2**attempt * 0.2, 5.0))
                continue
            failures = failed_items(response)
            if not failures:
                break
            failed_ids = {f.get("_id") for f in failures}
            pending = [d for d in pending if d[0] in failed_ids]
            if attempt == retries:
                raise RuntimeError(f"bulk create failed for {len(failures)} documents: {failures[:3]}")
            time.sleep(min(2**attempt * 0.2, 5.0))


def create_index(base_url: str, index: str, mapping: dict = INDEX_MAPPING, timeout: float = 30.0) -> None:
    """Creates the index with its mapping (location as a geo point) if absent."""
    request = urllib.request.Request(
        base_url.rstrip("/") + "/" + index,
        data=json.dumps({"mappings": mapping}).encode("utf-8"),
        method="PUT",
        headers={"Content-Type": "application/json"},
    )
    try:
        urllib.request.urlopen(request, timeout=timeout).close()
    except urllib.error.HTTPError as exc:
        if "resource_already_exists" not in exc.read().decode("utf-8", "replace"):
            raise


def index_documents(docs: DataFrame, base_url: str, index: str = "delivery") -> None:
    """Create-only writes of ``(doc_id, doc)`` rows, from every partition in
    parallel."""
    docs.select("doc_id", "doc").foreachPartition(lambda rows: write_partition(rows, base_url, index))
