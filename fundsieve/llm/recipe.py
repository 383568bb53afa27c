"""Configuration for corpus preparation."""

from fundsieve.llm.mixing import Mixture

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24

# Upsample curated sources and lower-resource languages at the expense of the web crawl.
MIXTURE = Mixture(
    domains={
        **{f"src{number}": "encyclopedias" for number in range(1, 4)},
        **{f"src{number}": "books" for number in range(4, 8)},
        **{f"src{number}": "news" for number in range(8, 13)},
    },
    weights={
        "domain": {"web": 40, "encyclopedias": 25, "books": 20, "news": 15},
        "lang": {"en": 46, "de": 18, "fr": 18, "es": 18},
    },
    corpus_share=0.75,
    max_epochs=2,
)
