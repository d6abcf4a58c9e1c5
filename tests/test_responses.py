"""Model answer validation and the lenient news record."""

import pytest

from webdigest.functions.jsonvalues import classify_response, decode_counter

OK = '{"title": "t", "news_origin": "o", "resume": "", "transcription": "x"}'


@pytest.mark.parametrize(
    "text,reason",
    [
        (None, "call_failed"),
        ('{"title": "t"', "bad_json"),
        ("```json\n" + OK + "\n```", "bad_json"),
        (OK + " trailing", "bad_json"),
        ('[{"title": "t"}]', "not_object"),
        ('{"title": "t", "news_origin": "o", "resume": "r"}', "missing_field"),
        ('{"title": null, "news_origin": "o", "resume": "r", "transcription": "x"}', "not_string"),
        ('{"title": "t", "news_origin": 811, "resume": "r", "transcription": "x"}', "not_string"),
        ('{"title": NaN, "news_origin": "o", "resume": "r", "transcription": "x"}', "bad_json"),
        ("  \n" + OK + "\t", None),
    ],
)
def test_reasons(text, reason):
    valid, got = classify_response(text)[:2]
    assert got == reason and valid == (reason is None)


def test_repeated_key_keeps_last_and_escapes_decode():
    out = classify_response('{"title": "a", "title": "\\u00e9", "news_origin": "o", "resume": "", "transcription": "x"}')
    assert out[:3] == (True, None, "é")


def test_counter_decoding():
    assert decode_counter('{"files_read": 3, "lines_read": 9}') == (True, 3, 9)
    assert decode_counter('{"files_read": "3", "lines_read": 9}') == (True, None, 9)
    assert decode_counter('{"files_read": true, "lines_read": 1.0}') == (True, None, None)
    assert decode_counter("oops") == (False, None, None)
    assert decode_counter("[1, 2]") == (True, None, None)
