"""Test payloads and expected parse results. All are synthetic, including the corrupted ones."""

TS = "2024-01-30T08:00:00.250Z"
READING = (192, 0.5, TS)

_READING_JSON = f'{{"q":192,"v":0.5,"ts":"{TS}"}}'
_EMPTY_READING = (None, None, None)


def _expand_placeholders(payload: str | None) -> str | None:
    return payload and payload.replace("$R", _READING_JSON).replace(
        "$T", f'"ts":"{TS}"'
    )


# Valid payloads mapped to their expected tags and readings, in payload order.
_VALID_TEMPLATES = {
    '{"A":[$R]}': {"A": [READING]},
    '{"A":[$R,$R]}': {"A": [READING] * 2},
    '{"B":[$R, $R],"A":[$R],"a":[$R]}': {
        "B": [READING] * 2,
        "A": [READING],
        "a": [READING],
    },
    ' {\r\n\t"A" : [ $R ]\n} ': {"A": [READING]},
    "{}": {},
    '{"A":[]}': {"A": []},
    '{"A":[],"B":[$R]}': {"A": [], "B": [READING]},
    '{"A":[{}],"NEW":[{}]}': {"A": [_EMPTY_READING], "NEW": [_EMPTY_READING]},
    '{"A":[{"q":null,"v":null,"ts":null}]}': {"A": [_EMPTY_READING]},
    '{"A":[{$T}]}': {"A": [(None, None, TS)]},
    '{"A":[{$T,"v":-2E3,"q":0}]}': {"A": [(0, -2000.0, TS)]},
    '{"A":[{"q":"7","v":"0.5",$T}]}': {"A": [(7, 0.5, TS)]},
    '{"A":[{"q":7.0,$T},{"q":1e2},{"q":-2147483648}]}': {
        "A": [(7, None, TS), (100, None, None), (-(2**31), None, None)]
    },
    '{"A":[{"q":1,"q":2,$T}]}': {"A": [(2, None, TS)]},
    '{"A":[{"q":"x","q":2,"v":1,"v":null,$T}]}': {"A": [(2, None, TS)]},
    '{"A":[{"Q":"x","seq":5,"ok":true,$T}]}': {"A": [(None, None, TS)]},
    '{"A":[{"extra":{"q":"x","list":[1,{}]},"more":[],"none":null,$T}]}': {
        "A": [(None, None, TS)]
    },
    '{"A":[{"v":1e300,$T},{"v":2e23,$T},{"v":5e-10,$T}]}': {
        "A": [(None, 1e300, TS), (None, 2e23, TS), (None, 5e-10, TS)]
    },
    '{"A":[{"ts":1706601600},{"ts":1.50},{"ts":true},{"ts":""}]}': {
        "A": [(None, None, text) for text in ("1706601600", "1.50", "true", "")]
    },
    '{"A":[{"ts":"2024-01-30 08:00:00 UTC"}],"NEW":[{"ts":"2024-01-30 08:00:00 UTC"}]}': {
        name: [(None, None, "2024-01-30 08:00:00 UTC")] for name in ("A", "NEW")
    },
    '{"NO_ASSET":[$R],"BROKEN":[$R]}': {"NO_ASSET": [READING], "BROKEN": [READING]},
    "{'A':[{'ts':'it\\'s \"now\"'}]}": {"A": [(None, None, 'it\'s "now"')]},
    "/* a */{A:[{q:192, // b\n v:0.5,$T}]} // c": {"A": [READING]},
    '{"":[$R]}': {"": [READING]},
    '{"q":[{$T}],"v":[{$T}],"ts":[{"q":1}]}': {
        "q": [(None, None, TS)],
        "v": [(None, None, TS)],
        "ts": [(1, None, None)],
    },
    r'{"\"q":[{$T}]}': {'"q': [(None, None, TS)]},
    r'{"\u00b0C \ud83d\ude00\\\"\/":[$R]}': {'°C 😀\\"/': [READING]},
    '{"軸😀":[$R],"\uffff":[$R],"😀":[$R]}': dict.fromkeys(
        ["軸😀", "\uffff", "😀"], [READING]
    ),
    '{"a],b},{c":[{"ts":"x},{y // z"}]}': {"a],b},{c": [(None, None, "x},{y // z")]},
}

# Invalid payloads, grouped by the first validation check they fail.
_INVALID_TEMPLATES = {
    "blank": [None, "", " \t\r\n"],
    "not_object": [
        "null",
        "not json",
        "[]",
        '[{"A":[$R]}]',
        '"{}"',
        "\ufeff{}",
        "/**/{",
    ],
    "bad_syntax": [
        '{"A":[$R',
        '{"A":[$R,{"q":1',
        '{"A":[$R]} x',
        '{"A":[$R]}\0',
        '{"A":[$R]}]',
        '{"A":[$R]},{}] x',
        '{"A":[$R]}{"A":[$R]}',
        '{"A":[$R]} /* open',
        '{"A":[$R,]}',
        '{"A":[$R],}',
        '{"A":[$R$R]}',
        '{"A"=[$R]}',
        '{"A":[$R;$R]}',
        '{"A":[{"v":NaN}]}',
        '{"A":[{"q":07}]}',
        '{"A":[{"v":1.}]}',
        '{"A":[{"ts":now}]}',
        '{"A\tB":[$R]}',
        r'{"A\x":[$R]}',
    ],
    "repeated_tag": [
        '{"A":[$R],"A":[$R]}',
        r'{"A":[$R],"\u0041":[$R]}',
        '{"A":1,"A":2}',
    ],
    "bad_shape": [
        '{"A":$R}',
        '{"A":null}',
        '{"A":""}',
        '{"A":[1]}',
        '{"A":[[]]}',
        '{"A":[null]}',
    ],
    "bad_field": [
        '{"A":[{"q":7.5}]}',
        '{"A":[{"q":2147483648}]}',
        '{"A":[{"q":true}]}',
        '{"A":[{"q":""}]}',
        '{"A":[{"q":[1]}]}',
        '{"A":[$R],"B":[{"v":"x"}]}',
        '{"A":[{"v":"NaN"}]}',
        '{"A":[{"v":"1d"}]}',
        '{"A":[{"v":1e999}]}',
        '{"A":[{"ts":{"a":1}}]}',
        '{"A":[{"ts":"{x"}]}',
        '{"A":[{"ts":"[x"}]}',
    ],
}

VALID_PAYLOADS = {
    _expand_placeholders(payload): tags for payload, tags in _VALID_TEMPLATES.items()
}
INVALID_PAYLOADS = {
    _expand_placeholders(text): cause
    for cause, payloads in _INVALID_TEMPLATES.items()
    for text in payloads
}
