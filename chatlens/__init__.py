"""chatlens: live-stream chat analytics on Apache Spark.

Raw chat records are filtered against emote dictionaries, scored for sentiment
and emotion by a pluggable model, and turned into a display feed and audience
metrics.  Every operator is a ``DataFrame -> DataFrame`` function that works on
batch tables and, where it makes sense, on Structured Streaming DataFrames.
"""

__version__ = "0.1.0"

EMOTIONS = ("happy", "sad", "angry", "neutral", "surprised", "disgusted", "fearful")
