-- uses: batched_members
SELECT *, batch < 6 AS selected FROM batched_members
