SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_day, topic,
       count(*) AS messages,
       sum(octet_length(payload))::BIGINT AS payload_bytes,
       -- CRC-32 bit by bit, lowest bit first; 3988292384 is its reversed polynomial.
       sum(xor(4294967295, list_reduce(
           flatten([[('0x' || byte)::BIGINT >> shift & 1 FOR shift IN range(8)]
                    FOR byte IN regexp_extract_all(hex(payload), '..')]),
           lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)),
           4294967295)))::BIGINT AS payload_checksum,
       make_timestamp(epoch_us(min(received_at))) AS first_received_at,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM broker_messages
GROUP BY ALL
