SELECT 'Summarize the follwoing question in two sentences: ' || body AS prompt,
       count(*) AS questions, min(question_id) AS first_question_id
FROM questions
WHERE body IS NOT NULL
GROUP BY 1
