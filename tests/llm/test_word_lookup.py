"""Looking words up one by one gives the ids of whole texts."""

import pytest

from rulelake.llm.tokens import TextEncoder, default_tokenizer, load_definition
from tokenizers import Tokenizer


@pytest.mark.parametrize("text", ["", "DON'T Stop\tit'S İI ΣΑΣ", "a <|StartOfText|> B", "a <|startoftext|> B! !"])
def test_ids_do_not_depend_on_lower_casing(text):
    encoder = TextEncoder(load_definition(default_tokenizer()), 1)
    ids, ends = encoder.encode([text.encode()])
    expected = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids + [1]
    assert ids.tolist() == expected and ends.tolist() == [len(expected)]


def test_new_plain_words_go_to_the_model_in_parts(monkeypatch):
    text = "half-baked, naïve façades (12.5%) straße! a!b <|startoftext|> it's x<|startoftext|>y ÿ÷ß µ été 日本 a_1b2"
    expected = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids + [1]
    encoder = TextEncoder(load_definition(default_tokenizer()), 1)
    whole, seen = encoder._whole, []
    monkeypatch.setattr(encoder, "_whole", lambda texts: seen.extend(texts) or whole(texts))
    assert encoder.encode([text.encode()])[0].tolist() == expected
    assert not [word for word in ("baked", "naïve", "straße", "a!b", "a_1b2") if word in " ".join(seen)]
    assert "it's" in " ".join(seen)


def test_other_splitting_rules_are_left_to_the_tokenizer():
    definition = load_definition(default_tokenizer()).replace(r"|[\\p{N}]|", r"|[\\p{N}]+|")
    assert definition != load_definition(default_tokenizer())
    text = "abc 2024, x12"
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids + [1]
    assert TextEncoder(definition, 1).encode([text.encode()])[0].tolist() == expected
