"""Deterministic stubs for generative models, so every job can run without a model service.

The stubs only echo their input in the expected response format. Pass a real model to get
meaningful output.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Mapping, Sequence


def quote_longest_line(prompt: str) -> str:
    """Stub text model that returns the longest line of the prompt."""
    return f"[stand-in] {max(prompt.splitlines(), key=len, default='')}"


def quote_lines_as_faqs(prompt: str) -> str:
    """Stub text model that returns the last 12 non-blank prompt lines as a JSON array of FAQs."""
    lines = [line for line in prompt.splitlines() if line.strip()][-12:]
    entries = [
        {
            "question": f"[stand-in] Question {number}?",
            "answer": line,
            "evidence": [line],
        }
        for number, line in enumerate(lines, start=1)
    ]
    return json.dumps(entries, ensure_ascii=False)


def quote_context(messages: Sequence[Mapping[str, str | None]]) -> str:
    """Stub chat model that returns a request summary and the first line of the system message."""
    system, *history, request = messages
    image_suffix = " and a picture" if request["image_url"] else ""
    first_line = system["message"].partition("\n")[0]
    summary = f"{len(history)} turns{image_suffix}, on {request['message']!r}"
    return f"[stand-in] After {summary}: {first_line}"


def fingerprint_image(url: str) -> str:
    """Stub image model that returns the image's truncated SHA-256 digest and size in bytes."""
    content = base64.b64decode(url.partition(",")[2])
    return f"[picture {hashlib.sha256(content).hexdigest()[:12]}, {len(content)} bytes]"
