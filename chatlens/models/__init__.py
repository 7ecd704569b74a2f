"""Pluggable classification backends.

A backend is a picklable zero-argument factory that returns a client; a client
takes a pandas Series of message texts and returns a Series of raw replies in
the chat-completion shape ``{"choices": [{"message": {"content": "..."}}]}``
where the content is JSON text with ``sentiment`` and ``emotion``.
"""

from chatlens.models.lexicon import LexiconBackend

__all__ = ["LexiconBackend"]
