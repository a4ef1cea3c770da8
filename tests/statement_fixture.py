"""A hand-built statement (words invented for the tests) and its expected rows."""

HEADER = [("Дата", 40), ("Контрагент", 110), ("Категория", 210), ("Описание", 310), ("Наличность", 410),
          ("Сумма", 530)]

LINES = [
    (1, 50, [("Расход", 40)]),
    (1, 80, HEADER),
    (1, 100, [("01.03.2024", 40), ("Лавĸа", 110), ("Продукты", 210), ("хлеб", 310), ("Карта", 410), ("1", 500),
              ("200,50", 508), ("₽", 545)]),
    (1, 110, [("питания,", 210), ("Быт", 260), ("Карта", 410)]),
    (1, 115, [("свежий", 310)]),
    (1, 130, [("02.03.2024", 40), ("Кофе-", 110), ("Кафе", 210), ("Карта", 410), ("-300", 505), ("₽", 545)]),
    (1, 140, [("хаус", 110), ("Наличные", 410)]),
    (1, 151, [("далеко", 310)]),
    (1, 170, [("Итого", 40), ("1", 500), ("500,50", 508), ("₽", 545)]),
    (1, 200, [("Переводы", 40)]),
    (1, 220, HEADER),
    (1, 240, [("03.03.2024", 40), ("Карта", 410), ("50", 510), ("₽", 545)]),
    (1, 300, [("Доход", 40)]),
    (1, 320, HEADER),
    (1, 340, [("05.03.2024", 40), ("Фирма", 110), ("Зарплата", 210), ("Карта", 410), ("90", 500), ("000,00", 512),
              ("₽", 545)]),
    (1, 700, [("Расход", 40)]),
    (2, 40, HEADER),
    (2, 60, [("06.03.2024", 40), ("Банк", 110), ("Проценты", 210), ("12,5", 510), ("₽", 545)]),
    (3, 60, [("07.03.2024", 40), ("Банк", 110), ("5", 510), ("₽", 545)]),
]

EXPECTED = [
    ("expense", "2024-03-01", "Лавка", "Продукты питания, Быт", "хлеб свежий", "Карта", "1200.50"),
    ("expense", "2024-03-02", "Кофе-хаус", "Кафе", None, "Карта → Наличные", "300.00"),
    ("income", "2024-03-05", "Фирма", "Зарплата", None, "Карта", "90000.00"),
    ("income", "2024-03-06", "Банк", "Проценты", None, None, "12.50"),
]

SCHEMA = "source_file string, page int, word_seq int, text string, x0 double, top double"


def words(extra=(), source_file="golden.pdf"):
    """Rows of the statement; ``extra`` adds (page, top, [(text, x0)]) lines."""
    lines = sorted(list(LINES) + list(extra), key=lambda line: (line[0], line[1]))
    rows, seq = [], {}
    for page, top, ws in lines:
        for t, x in ws:
            seq[page] = seq.get(page, 0) + 1
            rows.append((source_file, page, seq[page], t, float(x), float(top)))
    return rows
