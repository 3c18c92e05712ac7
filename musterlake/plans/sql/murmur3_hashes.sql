-- Adds the signed 32-bit Murmur3 hash, seed 42, of the ASCII column "text". Each leftover byte is a block of its own.
WITH bytes AS (
    SELECT *, [ascii(text[i])::HUGEINT FOR i IN range(1, len(text) + 1)] AS b, len(text) // 4 * 4 AS whole FROM $rows
),
blocks AS (
    SELECT
        * EXCLUDE (b, whole),
        [b[i] + 256 * b[i + 1] + 65536 * b[i + 2] + 16777216 * b[i + 3] FOR i IN range(1, whole, 4)]
            || b[whole + 1:] AS words
    FROM bytes
),
scrambled AS (
    SELECT * REPLACE (
        [(w * 32768 + w // 131072) * 461845907 % 4294967296 FOR w IN [v * 3432918353 % 4294967296 FOR v IN words]]
        AS words
    )
    FROM blocks
),
mixed AS (
    SELECT
        * EXCLUDE (words),
        xor(
            list_reduce(
                [42::HUGEINT] || words,
                lambda h, w: ((xor(h, w) * 8192 + xor(h, w) // 524288) * 5 + 3864292196) % 4294967296
            ),
            len(text)
        ) AS h
    FROM scrambled
),
spread_once AS (SELECT * REPLACE (xor(h, h // 65536) * 2246822507 % 4294967296 AS h) FROM mixed),
spread_twice AS (SELECT * REPLACE (xor(h, h // 8192) * 3266489909 % 4294967296 AS h) FROM spread_once)
SELECT * EXCLUDE (h), ((xor(h, h // 65536) + 2147483648) % 4294967296 - 2147483648)::BIGINT AS hashed
FROM spread_twice
