-- The dashboard's word for each label.
SELECT *
FROM (
    VALUES
        ('new', 'Новый'), ('repeat', 'Повторный'),
        ('yes', 'Да'), ('no', 'Нет'), ('none', 'Просрочки нет'),
        ('specialist', 'КС'), ('lawyer', 'Юрист'), ('collector', 'Коллектор'),
        ('classified', 'Классифицированные активы'), ('unclassified', 'Неклассифицированные активы')
) AS words(english, russian)
