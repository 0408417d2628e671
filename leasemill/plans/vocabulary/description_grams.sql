SELECT ingest_seq, n,
       unnest([array_to_string(filtered_words[i:i + n - 1], ' ')
               FOR i IN range(1, len(filtered_words) - n + 2)]) AS gram
FROM (SELECT *, unnest([1, 2, 3]) AS n FROM description_tokens)
