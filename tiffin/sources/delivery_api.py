"""Fetch functions for the delivery service's HTTP API."""

import json
import re
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from tiffin.functions.times import TIME_PATTERN
from tiffin.sources.paged_service import Document
from tiffin.sources.pages import DELIVERY_FEEDS

PAGE_SIZE = 50

_SEPARATOR = re.compile(r"\s*[\[,]\s*")


@dataclass(frozen=True)
class DeliveryApi:
    """API client providing the ``deliveries`` and ``couriers`` fetch functions. Raises on HTTP errors.

    ``time_field`` is the API sort field that corresponds to ``delivery_ts``.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    page_size: int = PAGE_SIZE
    timeout_seconds: float = 30
    time_field: str = "date"
    open_url: Callable = urllib.request.urlopen

    def deliveries(self, start: datetime, offset: int) -> list[Document]:
        params = {
            "from": f"{start:%Y-%m-%d %H:%M:%S}",
            "offset": offset,
            "sort_field": self.time_field,
        }
        return self._page("deliveries", params)

    def couriers(self, offset: int) -> list[Document]:
        return self._page("couriers", {"offset": offset, "sort_field": "_id"})

    def _page(self, feed: str, params: Mapping[str, object]) -> list[Document]:
        query = urllib.parse.urlencode(
            {**params, "sort_direction": "asc", "limit": self.page_size}
        )
        request = urllib.request.Request(
            f"{self.base_url}/{feed}?{query}", headers=dict(self.headers)
        )
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            body = response.read().decode()
        key_field, time_field = DELIVERY_FEEDS[feed]
        return [
            (
                _to_text(record.get(key_field)),
                _parse_timestamp(record.get(time_field)),
                raw_json,
            )
            for record, raw_json in _iter_json_array(body)
        ]


def _iter_json_array(body: str) -> Iterator[tuple[dict, str]]:
    """Yield each element of a JSON array with its raw text, which preserves numeric precision."""
    elements = json.loads(body)
    if not isinstance(elements, list):
        raise ValueError(f"the service answered with no list: {body[:200]}")
    decoder, end = json.JSONDecoder(), 0
    for element in elements:
        start = _SEPARATOR.match(body, end).end()
        _, end = decoder.raw_decode(body, start)
        yield element if isinstance(element, dict) else {}, body[start:end]


def _to_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _parse_timestamp(value: object) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(TIME_PATTERN, str(value))
            else None
        )
    except ValueError:
        return None
