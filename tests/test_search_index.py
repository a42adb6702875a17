"""Request bodies and response handling of the create-only search-index sink
(no search engine is contacted)."""

import json

from orderflow.sinks.search_index import bulk_create_body, failed_items


def test_bulk_body_creates_each_document():
    # Made-up documents for the test.
    body = bulk_create_body([("a1", '{"deliveryId":"a1"}'), ("a2", '{"deliveryId":"a2","foodCategory":"한식"}')], "delivery")
    lines = body.decode("utf-8").splitlines()
    assert [json.loads(line) for line in lines] == [
        {"create": {"_index": "delivery", "_id": "a1"}},
        {"deliveryId": "a1"},
        {"create": {"_index": "delivery", "_id": "a2"}},
        {"deliveryId": "a2", "foodCategory": "한식"},
    ]
    assert body.endswith(b"\n")


def test_existing_documents_count_as_stored():
    # A made-up bulk response: one created, one already present, one rejected.
    response = {
        "errors": True,
        "items": [
            {"create": {"_id": "a1", "status": 201}},
            {"create": {"_id": "a2", "status": 409, "error": {"type": "version_conflict_engine_exception"}}},
            {"create": {"_id": "a3", "status": 429, "error": {"type": "es_rejected_execution_exception"}}},
        ],
    }
    assert [f["_id"] for f in failed_items(response)] == ["a3"]
