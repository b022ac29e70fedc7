-- uses: screened_messages
SELECT seq, received_at, payload, reason FROM screened_messages WHERE reason IS NOT NULL
