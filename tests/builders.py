"""Builders for synthetic test data: JSON responses, topic records and shop pages."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

from renown.functions.markup import DEFAULT_SELECTORS


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after 2024-06-01."""
    return datetime(2024, 6, 1) + timedelta(days=offset_days)


def make_search_response(video_ids: Iterable[str | None]) -> str:
    return json.dumps(
        {"items": [{"id": {"videoId": video_id}} for video_id in video_ids]}
    )


def make_comment_entry(
    text: str | None, published_at: str | None = "2024-01-02T03:04:05Z"
) -> dict:
    comment = {"textOriginal": text, "publishedAt": published_at}
    return {"snippet": {"topLevelComment": {"snippet": comment}}}


def make_comment_page_response(
    texts: Iterable[str | None], next_token: str | None = None
) -> str:
    entries = [make_comment_entry(text) for text in texts]
    return json.dumps({"nextPageToken": next_token, "items": entries})


def record(
    offset: int,
    product: str,
    run_id: int,
    seq: int,
    text: str | None,
    country: str = "France",
    updated_at: str = "2024-01-02T03:04:05Z",
) -> tuple:
    """Build a topic record in partition 0."""
    key = json.dumps({"index": seq, "product": product, "run_id": run_id})
    value = json.dumps({"text": text, "country": country, "updated_at": updated_at})
    return 0, offset, day(0), key.encode(), value.encode()


def make_category_select(names: Iterable[str]) -> str:
    options = "".join(f"<option>{name}</option>" for name in ["All", *names])
    return f'<select id="{DEFAULT_SELECTORS.category_box_id}">{options}</select>'


def make_link_item(name: str, href: str) -> str:
    link = f'<a href="{href}"><span dir="auto">{name}</span></a>'
    return f'<li class="{DEFAULT_SELECTORS.link_item_class}">{link}</li>'


def make_grid_title(title: str) -> str:
    return f'<span class="{DEFAULT_SELECTORS.grid_title_classes}">{title}</span>'


def make_list_title(title: str) -> str:
    return f'<span class="{DEFAULT_SELECTORS.list_title_classes}">{title}</span>'
