SELECT envelope_id, pos, feed,
       CASE WHEN json_type(item, '$.messageId') = 'VARCHAR' THEN item ->> 'messageId' END AS message_ref,
       CASE WHEN json_type(item, '$.attributes.SenderId') = 'VARCHAR'
            THEN item ->> '$.attributes.SenderId' END AS sender_id,
       CASE WHEN json_type(item, '$.body') = 'VARCHAR' THEN item ->> 'body' END AS body
FROM ${batch_records}
WHERE feed IN ('training', 'vitals')
