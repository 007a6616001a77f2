SELECT dlqId,
       string_split(payloadGcsPath, '/')[1] AS part_1,
       string_split(payloadGcsPath, '/')[-1] AS part_last,
       CASE WHEN len(string_split(payloadGcsPath, '/')) >= 3 THEN string_split(payloadGcsPath, '/')[-3] END AS part_stage,
       CASE WHEN len(string_split(payloadGcsPath, '/')) >= 20 THEN string_split(payloadGcsPath, '/')[20] END AS part_20
FROM retry_control
