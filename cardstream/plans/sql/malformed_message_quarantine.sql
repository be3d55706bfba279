-- Messages whose value is not a JSON object, with the reason.
SELECT log_partition, log_offset, decode(msg_key) AS message_key,
       CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS message_value,
       CASE WHEN msg_value IS NULL THEN 'null'
            WHEN octet_length(msg_value) = 0 THEN 'empty'
            WHEN NOT json_valid(decode(msg_value)) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM card_messages
WHERE msg_value IS NULL OR octet_length(msg_value) = 0 OR NOT json_valid(decode(msg_value))
   OR json_type(decode(msg_value)::JSON) <> 'OBJECT'
