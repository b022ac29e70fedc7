"""Lightweight clients for the two external services, serialized and sent to the executors."""

from __future__ import annotations

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import NamedTuple, Protocol


class ServiceResponse(NamedTuple):
    """An HTTP status code and body. Both are None if no response was received."""

    http_code: int | None
    body: str | None


class TimelineService(Protocol):
    """Returns a user's statuses, newest first."""

    def page(
        self, app: str, screen_name: str, count: int, max_id: int | None
    ) -> ServiceResponse:
        """Fetch a JSON array of up to ``count`` statuses with IDs up to ``max_id``, using ``app``'s quota."""


class ScoringService(Protocol):
    """Scores a document and returns a profile tree."""

    def check(self) -> None:
        """Raise if this executor is not configured to send requests. Implementing this method is optional."""

    def profile(self, document: str) -> ServiceResponse:
        """Return the profile JSON for a JSON document."""


class Clock:
    """Provides the current time in epoch seconds and a sleep function. Inject a fake to skip the waits."""

    now = staticmethod(time.time)
    sleep = staticmethod(time.sleep)


@dataclass(frozen=True)
class HttpTimelines:
    """HTTP client for the timeline service at ``url``.

    Executors read each app's bearer token from the environment variable named by ``token_variable``,
    with ``{app}`` substituted, which keeps secrets out of query plans and logs.
    """

    url: str
    token_variable: str | None = None
    timeout: float = 30.0

    def page(
        self, app: str, screen_name: str, count: int, max_id: int | None
    ) -> ServiceResponse:
        """Request one page."""
        query = {"screen_name": screen_name, "count": count} | (
            {} if max_id is None else {"max_id": max_id}
        )
        request = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(query)}")
        return _send_request(
            request,
            self.token_variable and self.token_variable.format(app=app),
            self.timeout,
        )


@dataclass(frozen=True)
class HttpScoring:
    """HTTP scoring client for ``url``. ``token_variable`` names the environment variable with the bearer token."""

    url: str
    token_variable: str | None = None
    timeout: float = 60.0

    def check(self) -> None:
        """Raise if the URL is not HTTP(S) or the token is missing."""
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"{self.url} is not an HTTP address.")
        if self.token_variable and not os.environ.get(self.token_variable):
            raise LookupError(f"The executors have no token in {self.token_variable}.")

    def profile(self, document: str) -> ServiceResponse:
        """POST one document for scoring."""
        headers = {"Content-Type": "application/json", "Accept": "application/json"}
        return _send_request(
            urllib.request.Request(self.url, document.encode(), headers),
            self.token_variable,
            self.timeout,
        )


def _send_request(
    request: urllib.request.Request, token_variable: str | None, timeout: float
) -> ServiceResponse:
    if token_variable:
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[token_variable]}"
        )
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return ServiceResponse(
                response.status, response.read().decode(errors="replace")
            )
    except (OSError, http.client.HTTPException):
        return ServiceResponse(None, None)
