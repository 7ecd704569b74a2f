"""Display rules of the chat feed: sentiment colour and emotion icon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def js_round(x: Column) -> Column:
    """Rounding as the browser's Math.round does it: floor(x + 0.5)."""
    return F.floor(x + F.lit(0.5))


def sentiment_color(score: Column) -> Column:
    """Red-yellow-green colour for a score in [-1, 1].

    s < 0: rgb(255, round(255*(s+1)), 0); otherwise rgb(round(255*(1-s)), 255, 0).
    Out-of-range scores are not clamped; a NULL score gives NULL.
    """
    s = score.cast("double")
    return (F.when(s < 0, F.format_string("rgb(255,%d,0)", js_round(F.lit(255.0) * (s + 1))))
            .when(s >= 0, F.format_string("rgb(%d,255,0)", js_round(F.lit(255.0) * (1 - s)))))


def uri_component(text: Column) -> Column:
    """Percent-encoding as JavaScript's encodeURIComponent does it.

    ``url_encode`` follows the HTML form rules, so the space and the characters
    ``! ' ( ) ~`` are changed back to what encodeURIComponent writes.
    """
    encoded = F.url_encode(text)
    for form, uri in (("+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("),
                      ("%29", ")"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form), F.lit(uri))
    return encoded


def emotion_icon(emotion: Column) -> Column:
    """Icon path /static/images/<emotion>.png, NULL for a NULL emotion."""
    return F.when(emotion.isNotNull(),
                  F.concat(F.lit("/static/images/"), uri_component(emotion), F.lit(".png")))
