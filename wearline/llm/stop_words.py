"""Lowercase stop words for several European languages."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all also an and any are as at be because been but by can could did do for from had has have
        he her his how i if in into is it its more my no not of on one or our out she so some than that the their them
        then there these they this to up was we were what when which who will with would you your""",
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es
        für hat ich im in ist mit nach nicht noch nur oder sich sie sind um und vom von vor war werden wie wir wird zu
        zum zur über""",
    "fr": """au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ont
        ou par pas plus pour que qui sa se ses son sont sur un une vous à été""",
    "es": """al como con cuando de del el en entre es esta este fue ha la las le lo los muy más no o para pero por que
        se sin sobre son su sus también un una y ya""",
    "it": "a al alla anche che come con da dei del della di e gli i il in la le ma nel non per più si sono un una è",
    "nl": "aan als bij dat de die door een en er het in is maar met naar niet om ook op te uit van voor was ze zijn",
    "pt": "a ao as com como da das de do dos e em foi mais mas na no não o os ou para por que se seu sua um uma é",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
