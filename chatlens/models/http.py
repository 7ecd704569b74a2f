"""A chat-completion backend over HTTP (OpenAI-compatible endpoints).

One client per task; requests are sent with bounded concurrency and retried
with backoff while that can help.  A text that gets no answer has a NULL reply, so
the pipeline marks its row, and the cause is logged; an endpoint that refuses every
request (wrong key, model or address) fails the job.  The endpoint, model and key
come from the caller; nothing is read from the environment here.
"""

from __future__ import annotations

import http.client
import json
import logging
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

PROMPT = (
    "Rate the sentiment of this live-stream chat message from -1 (very negative) "
    "to 1 (very positive) and pick its emotion from: happy, sad, angry, neutral, "
    "surprised, disgusted, fearful. Answer with JSON only, exactly like "
    '{"sentiment": 0.3, "emotion": "happy"}.\nMessage: '
)


log = logging.getLogger(__name__)

REFUSED = (401, 403, 404)  # no other text would fare better
PASSING = (408, 425, 429)  # and all from 500: worth another attempt


class HttpChatBackend:
    def __init__(self, url: str, model: str, api_key: str, max_tokens: int = 100,
                 concurrency: int = 8, retries: int = 3, timeout: float = 30.0):
        self.url, self.model, self.api_key = url, model, api_key
        self.max_tokens, self.concurrency = max_tokens, concurrency
        self.retries, self.timeout = retries, timeout

    def _ask(self, text: str):
        payload = json.dumps({
            "model": self.model, "temperature": 0, "max_tokens": self.max_tokens,
            "messages": [{"role": "user", "content": PROMPT + text}],
        }).encode("utf-8")
        request = urllib.request.Request(self.url, data=payload, headers={
            "Content-Type": "application/json", "Authorization": f"Bearer {self.api_key}"})
        cause = None
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.read().decode("utf-8")
            except urllib.error.HTTPError as error:
                if error.code in REFUSED:
                    raise
                cause = error
                if error.code < 500 and error.code not in PASSING:
                    break
            except (OSError, http.client.HTTPException) as error:
                cause = error
            if attempt + 1 < self.retries:
                time.sleep(2 ** attempt)
        log.warning("no reply from %s: %s", self.url, cause)
        return None

    def __call__(self):
        def client(texts):
            import pandas as pd

            with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
                replies = list(pool.map(lambda t: None if t is None else self._ask(t), texts))
            return pd.Series(replies, dtype="object")

        return client
