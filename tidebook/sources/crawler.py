"""Crawl one region's paginated feed over the network. This code runs on executors.

The module is pickled by value and imports nothing else from the package, so the package does not
need to be installed on executors.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Crawler:
    """Fetches pages with a ``timeout`` in seconds per attempt and linear backoff between retries.

    Links are followed only to the start URL's origin and to the origins in ``allowed_sites``, such
    as ``https://cdn.example``.
    """

    timeout: float = 30.0
    attempts: int = 3
    retry_pause: float = 1.0
    allowed_sites: tuple[str, ...] = ()

    def follow(self, start_href: str) -> Iterator[dict]:
        """Yield the pages of one chain, stopping at the last page or when a cycle is detected.

        If a page has no body, ``failure`` holds the reason: 'site_not_allowed', 'unreachable' or
        'not_utf8'.
        """
        allowed_origins = {
            _parse_origin(url) for url in (start_href, *self.allowed_sites)
        }
        visited: set[str] = set()
        href: str | None = start_href
        while href is not None and href not in visited:
            is_allowed = _parse_origin(href) in allowed_origins
            body, failure = (
                self._download(href) if is_allowed else (None, "site_not_allowed")
            )
            now = datetime.now(timezone.utc)
            yield dict(
                href=href,
                body=body,
                page_no=len(visited),
                landed_at=now,
                failure=failure,
            )
            visited.add(href)
            href = _extract_next_link(body)

    def _download(self, href: str) -> tuple[str | None, str | None]:
        """Return ``(body, None)`` on success, or ``(None, reason)`` for the last failed attempt."""
        failure = None
        for attempt in range(self.attempts):
            time.sleep(self.retry_pause * attempt)
            try:
                with urllib.request.urlopen(href, timeout=self.timeout) as response:
                    return response.read().decode(), None
            except UnicodeDecodeError:
                failure = "not_utf8"
            except (OSError, ValueError, http.client.HTTPException):
                failure = "unreachable"
        return None, failure


def _parse_origin(href: str) -> tuple[str, str] | None:
    try:
        return urlsplit(href)[:2]
    except ValueError:
        return None


def _extract_next_link(body: str | None) -> str | None:
    """Return the next page's URL, or None if ``body`` is not a valid page or has no next link."""
    try:
        page = json.loads(body)
        items, href = page["items"], page["next"]["href"]
    except (TypeError, ValueError, KeyError, RecursionError):
        return None
    return href if isinstance(items, list) and isinstance(href, str) else None
