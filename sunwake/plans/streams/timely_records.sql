-- The records whose own clock is within ten minutes of their arrival.
SELECT * FROM (${keyed_records}) WHERE abs(timestamp::HUGEINT - epoch_us(received_at) // 1000) <= 600000
