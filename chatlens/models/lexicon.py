"""A deterministic keyword backend.

It answers like a chat model would, from a small cue-word table, so pipelines
can run end to end (and tests can predict every score) without a network.
It says nothing about the quality of any real model.
"""

from __future__ import annotations

import json
import re

# Cue word, sentiment, emotion; the first cue of this list found among the
# message's tokens decides.
# Scores are exact in binary so sums do not depend on the order of addition.
DEFAULT_CUES = (
    ("love", 0.75, "happy"),
    ("sad", -0.5, "sad"),
    ("hate", -1.0, "angry"),
    ("wow", 0.5, "surprised"),
    ("gross", -0.75, "disgusted"),
    ("scared", -0.25, "fearful"),
)
NO_CUE = (0.0, "neutral")
_SPLIT = re.compile(r"[ \t\n\x0b\f\r]+")


def reply_for(sentiment: float, emotion: str) -> str:
    answer = json.dumps({"sentiment": sentiment, "emotion": emotion})
    return json.dumps({"choices": [{"message": {"content": answer}}]})


class LexiconBackend:
    """Factory for the keyword client; picklable and cheap to build per task."""

    def __init__(self, cues=DEFAULT_CUES):
        self.cues = tuple(cues)

    def __call__(self):
        cues = self.cues

        def client(texts):
            import pandas as pd

            out = []
            for text in texts:
                if text is None:
                    out.append(None)
                    continue
                present = set(_SPLIT.split(text))
                hit = next(((score, emotion) for word, score, emotion in cues
                            if word in present), NO_CUE)
                out.append(reply_for(*hit))
            return pd.Series(out, dtype="object")

        return client
