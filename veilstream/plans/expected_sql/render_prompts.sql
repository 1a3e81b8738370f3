SELECT question_id,
       CASE WHEN body IS NULL THEN NULL
            ELSE 'Summarize the follwoing question in two sentences: ' || body END AS prompt
FROM questions
