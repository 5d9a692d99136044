returns AS (
    SELECT
        run_id, episode, here.step, here.state, here.action,
        sum(later.reward * pow(0.99, later.step - here.step)) AS discounted_return
    FROM complete_steps here JOIN complete_steps later USING (run_id, episode)
    WHERE later.step >= here.step
    GROUP BY ALL
)
