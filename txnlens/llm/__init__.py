"""Training-data operators: what a corpus goes through before a language model reads it.

* ``licenses``      -- licence families named in a document's paragraphs
* ``stream_dedup``  -- exact de-duplication with durable streaming state
* ``archives``      -- ARC to WARC conversion with revisit records
* ``language``      -- language identification by cross-parsing
* ``quality``       -- quality scoring by two co-trained views
* ``topk``          -- exact top-k inner-product search
* ``bpe``           -- byte-level BPE encoding and decoding
* ``near_dedup``    -- weighted near-duplicate classes
* ``pii``           -- personal-data spans
* ``packing``       -- packing of token sequences into windows
* ``resampling``    -- importance resampling towards a target collection
* ``prefix_trie``   -- shared openings of conversations
* ``toxicity``      -- sparse linear toxicity scores

``queries`` applies each of them to a folder of tables.
"""
